SELECT
    student_id, src_seq, (SELECT titled FROM tidy WHERE raw = last_name) AS last_name,
    try_cast(birth_date AS DATE) AS birth_date,
    CASE program
        WHEN 'BS Software Eng' THEN 'BS Software Engineering'
        WHEN 'BS Electrical' THEN 'BS Electrical Engineering'
        ELSE program END AS program,
    (SELECT titled FROM tidy WHERE raw = city) AS city
FROM raw_students
WHERE student_id IS NOT NULL AND regexp_full_match(birth_date, '\d{4}-\d\d-\d\d')
    AND try_cast(birth_date AS DATE) BETWEEN DATE '1964-12-31' AND DATE '2009-12-31'
QUALIFY src_seq = max(src_seq) OVER (PARTITION BY student_id)
