WITH variety AS (
    SELECT student_id, count(*) AS row_count,
        count(DISTINCT [COLUMNS(* EXCLUDE (src_seq, student_id))]) AS '\0'
    FROM raw_students WHERE student_id IS NOT NULL
    GROUP BY student_id
)
SELECT student_id, column_name, distinct_values, row_count
FROM (
    UNPIVOT variety ON COLUMNS(* EXCLUDE (student_id, row_count))
    INTO NAME column_name VALUE distinct_values
)
WHERE distinct_values > 1
