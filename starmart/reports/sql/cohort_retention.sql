SELECT
    admission_year, year - admission_year AS years_since,
    count(DISTINCT student_id) AS active_students, cohort_size,
    count(DISTINCT student_id) / cohort_size AS retention
FROM (
    SELECT student_id, admission_year, count(*) OVER (PARTITION BY admission_year) AS cohort_size
    FROM students WHERE admission_year BETWEEN 2000 AND 2025
)
JOIN dated_results USING (student_id)
WHERE year >= admission_year
GROUP BY admission_year, year, cohort_size
