WITH spellings (report, label, people, top) AS (
    SELECT 'gender_distribution', gender, count(*), NULL FROM students GROUP BY gender
    UNION ALL SELECT 'top_programs', program, count(*), 10 FROM students GROUP BY program
    UNION ALL SELECT 'top_job_titles', job_title, count(*), 8 FROM employees GROUP BY job_title
)
SELECT
    report, lower(s.label) AS group_key, first(s.label ORDER BY people DESC, s.label) AS label,
    sum(people)::BIGINT AS headcount
FROM spellings s
GROUP BY report, top, group_key
QUALIFY top IS NULL
    OR row_number() OVER (PARTITION BY report ORDER BY headcount DESC, group_key NULLS FIRST) <= top
