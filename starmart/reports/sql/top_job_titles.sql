SELECT job_title, count(*) AS count
FROM first_employees
GROUP BY ALL
ORDER BY count DESC, job_title NULLS FIRST
LIMIT 8
