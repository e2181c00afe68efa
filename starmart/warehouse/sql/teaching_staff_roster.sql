SELECT employee_id, job_title, department_id
FROM first_employees
WHERE employee_id IN (FROM instructors) OR NOT EXISTS (FROM instructors)
