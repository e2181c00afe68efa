SELECT gender, count(*) AS count FROM students GROUP BY ALL
