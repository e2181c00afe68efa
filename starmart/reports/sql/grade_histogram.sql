SELECT (low // 5 + 1)::INT AS bin, low::INT AS lower_bound, count(grade) AS record_count
FROM range(0, 100, 5) AS bins (low)
LEFT JOIN academic_records ON grade >= low AND (grade < low + 5 OR grade = 100 AND low = 95)
GROUP BY ALL
