WITH texts AS (
    SELECT
        table_name, src_seq,
        regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
    FROM (
        SELECT 'raw_students' AS table_name, src_seq, birth_date AS raw FROM raw_students
        UNION ALL SELECT 'raw_employees', src_seq, hire_date FROM raw_employees
        UNION ALL SELECT 'raw_calendar', src_seq, calendar_date FROM raw_calendar
    )
),
forms (place, form, shape, as_iso) AS (
    VALUES (1, 'yyyy-MM-dd', '(\d{4}-\d\d-\d\d)', '\1'),
        (2, 'yyyy-MM-dd HH:mm:ss', '(\d{4}-\d\d-\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d', '\1'),
        (3, 'yyyy/MM/dd', '(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3'),
        (4, 'MM/dd/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
        (5, 'dd/MM/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1')
),
fits AS (
    SELECT table_name, src_seq, form, try_cast(regexp_replace(text, shape, as_iso) AS DATE) AS date
    FROM texts JOIN forms ON regexp_full_match(text, shape)
    WHERE date >= DATE '0001-01-01'
    QUALIFY row_number() OVER (PARTITION BY table_name, src_seq ORDER BY place) = 1
)
SELECT
    table_name, src_seq,
    CASE WHEN form IS NOT NULL THEN 'parsed' WHEN text <> '' THEN 'unreadable' ELSE 'missing' END
        AS status,
    form, date
FROM texts LEFT JOIN fits USING (table_name, src_seq)
