SELECT
    employee_id,
    (SELECT titled FROM tidy WHERE raw = first_name) AS first_name,
    (SELECT titled FROM tidy WHERE raw = last_name) AS last_name,
    (SELECT lower(stripped) FROM tidy WHERE raw = email) AS email,
    phone, hired AS hire_date, job_title, repaired_salary AS salary,
    repaired_department AS department_id, department_repaired,
    coalesce(manager_id, 0) AS manager_id, employment_type,
    CASE WHEN lower(benefits_eligible) IN ('1', 'true') THEN true
        WHEN lower(benefits_eligible) IN ('0', 'false') THEN false END AS benefits_eligible,
    coalesce(round((DATE '2025-12-31' - hired) / 365.25, 1), 0)::DECIMAL(5, 1) AS tenure_years
FROM placed_employees
