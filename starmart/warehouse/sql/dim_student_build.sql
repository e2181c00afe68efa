SELECT
    student_id,
    (SELECT titled FROM tidy WHERE raw = first_name) AS first_name,
    (SELECT titled FROM tidy WHERE raw = last_name) AS last_name,
    gender, birth_date,
    CASE WHEN admission_year BETWEEN 2000 AND 2025 THEN admission_year ELSE 2019 + floor(
        ('0x' || md5('42|admission year|' || student_id)[:13])::BIGINT / 2 ** 52 * 7
    ) END::INT AS admission_year,
    (admission_year BETWEEN 2000 AND 2025) IS NOT TRUE AS year_repaired,
    program,
    (SELECT titled FROM tidy WHERE raw = city) AS city,
    (SELECT titled FROM tidy WHERE raw = country) AS country,
    make_timestamp(epoch_us(created_at))::DATE AS created_at, age
FROM students
