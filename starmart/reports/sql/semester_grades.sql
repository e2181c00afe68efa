SELECT semester, avg(grade) AS avg_grade, count(grade) AS enrollment
FROM academic_records JOIN dates USING (date_key)
GROUP BY ALL
HAVING enrollment > 0
