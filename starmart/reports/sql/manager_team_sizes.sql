WITH RECURSIVE walks AS (
    SELECT employee_id AS reached, [employee_id] AS visited FROM first_employees
    UNION ALL
    SELECT manager_id, list_append(visited, manager_id)
    FROM walks JOIN first_employees ON employee_id = reached
    WHERE manager_id <> 0 AND NOT list_contains(visited, manager_id)
)
SELECT
    reached AS manager_id, count(*) FILTER (len(visited) = 2) AS direct_reports,
    count(*) AS team_size, (max(len(visited)) - 1)::INT AS levels
FROM walks
WHERE len(visited) > 1 AND reached IN (SELECT employee_id FROM first_employees)
GROUP BY ALL
