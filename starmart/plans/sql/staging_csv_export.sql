SELECT
    src_seq, student_id,
    nullif(COLUMNS(['first_name', 'last_name', 'gender', 'birth_date']), '') AS '\0',
    admission_year,
    nullif(COLUMNS(['program', 'city', 'country']), '') AS '\0',
    make_timestamp(epoch_us(created_at))::DATE AS created_at
FROM raw_students
