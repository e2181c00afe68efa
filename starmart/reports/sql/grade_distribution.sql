SELECT grade, count(*) AS count FROM academic_records GROUP BY ALL HAVING grade IS NOT NULL
