SELECT
    department_id, department_name,
    if(manager_id IN (SELECT employee_id FROM raw_employees), manager_id, 0) AS manager_id,
    budget, location
FROM departments
