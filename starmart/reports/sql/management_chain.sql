WITH RECURSIVE below AS (
    SELECT employee_id, if(coalesce(manager_id, 0) = 0, 'rooted', 'broken') AS status,
        employee_id AS top_id, 0 AS depth
    FROM first_employees
    WHERE coalesce(manager_id, 0) = 0 OR manager_id NOT IN (SELECT employee_id FROM first_employees)
    UNION ALL
    SELECT e.employee_id, status, top_id, depth + 1
    FROM below JOIN first_employees e ON nullif(e.manager_id, 0) = below.employee_id
)
SELECT employee_id, coalesce(status, 'loop') AS status, top_id, depth
FROM first_employees LEFT JOIN below USING (employee_id)
