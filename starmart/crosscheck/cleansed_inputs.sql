-- The cleansed master data and the screened events, which the other statements build on.
WITH
first_employees AS (
    SELECT * FROM raw_employees WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY src_seq) = 1
),
first_students AS (
    SELECT * FROM raw_students
    WHERE student_id IS NOT NULL AND regexp_full_match(birth_date, '\d{4}-\d\d-\d\d')
      AND try_cast(birth_date AS DATE) BETWEEN DATE '1964-12-31' AND DATE '2009-12-31'
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY src_seq) = 1
),
first_courses AS (
    SELECT * FROM raw_courses WHERE course_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY src_seq) = 1
),
first_departments AS (
    SELECT * FROM department_docs WHERE department_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY src_seq) = 1
),
first_accounts AS (
    SELECT * FROM raw_accounts WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src_seq) = 1
),
first_vendors AS (
    SELECT * FROM raw_vendors WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY src_seq) = 1
),
-- Every free text with its stripped and its title-cased form, to be looked up by value.
tidy AS (
    SELECT
        raw,
        regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS stripped,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])
        ), ''), '') AS titled
    FROM (
        SELECT unnest([first_name, last_name, city, country]) AS raw FROM raw_students
        UNION SELECT unnest([first_name, last_name, email]) FROM raw_employees
        UNION SELECT unnest([vendor_name, contact_person, email]) FROM raw_vendors
        UNION SELECT course_code FROM raw_courses
        UNION SELECT department_name FROM department_docs
    )
    WHERE raw IS NOT NULL
),
dates AS (
    SELECT
        date_key,
        CASE WHEN regexp_full_match(calendar_date, '\d{4}-\d\d-\d\d') AND calendar_date >= '0001'
            THEN try_cast(calendar_date AS DATE) END AS date,
        year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
        week_no AS week, day(date)::INT AS day, dayname(date) AS weekday,
        coalesce(isodow(date) > 5, false) AS is_weekend,
        ['Spring', 'Summer', 'Fall'][(month(date) + 3) // 4] || ' ' || year(date) AS semester
    FROM raw_calendar WHERE date_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY src_seq) = 1
),
students AS (
    SELECT * REPLACE (
        birth_date::DATE AS birth_date,
        CASE program
            WHEN 'BS Software Eng' THEN 'BS Software Engineering'
            WHEN 'BS Electrical' THEN 'BS Electrical Engineering'
            ELSE program END AS program
    ), trunc((DATE '2025-12-31' - birth_date::DATE) / 365.25)::INT AS age
    FROM first_students
),
courses AS (
    SELECT
        *,
        try_cast(regexp_extract(course_code, '[0-9]+') AS DOUBLE) AS number,
        CASE WHEN number IS NULL THEN 'Unknown' WHEN number < 200 THEN 'Introductory'
            WHEN number < 400 THEN 'Intermediate' ELSE 'Advanced' END AS course_level,
        CASE WHEN credit_hours IN (2, 3, 4) THEN credit_hours END AS valid_hours,
        ('0x' || md5('42|credit hours|' || course_id)[:13])::BIGINT / 2 ** 52 AS draw,
        coalesce(valid_hours, 2 + floor(draw * 3))::INT AS repaired_hours
    FROM first_courses
),
departments AS (
    SELECT d.* REPLACE (t.stripped AS department_name)
    FROM first_departments d LEFT JOIN tidy t ON t.raw = d.department_name
),
vendors AS (
    SELECT v.* REPLACE (t.titled AS vendor_name)
    FROM first_vendors v LEFT JOIN tidy t ON t.raw = v.vendor_name
),
-- Lowest and highest yearly salary per job title.
bands (job_title, low, high) AS (
    VALUES ('Professor', 70000, 120000), ('Associate Professor', 60000, 90000),
        ('Assistant Professor', 50000, 75000), ('Lecturer', 40000, 60000),
        ('HR Manager', 55000, 80000), ('Finance Officer', 45000, 70000),
        ('Department Head', 80000, 130000), ('Administrative Assistant', 35000, 50000),
        ('IT Support', 40000, 65000), ('Research Assistant', 30000, 45000)
),
employees AS (
    SELECT
        e.*,
        CASE WHEN regexp_full_match(hire_date, '\d{4}-\d\d-\d\d') AND hire_date >= '0001'
            THEN try_cast(hire_date AS DATE) END AS hired,
        coalesce(low, 30000) AS band_min, coalesce(high, 120000) AS band_max,
        try_cast(salary AS DECIMAL(38, 24)) AS exact,
        CASE WHEN salary IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(salary, '-?\d+(\.\d+)?') THEN 'unreadable'
            WHEN salary LIKE '-%' OR exact < band_min THEN 'below'
            WHEN exact <= band_max THEN 'kept' ELSE 'above' END AS status,
        CASE WHEN status = 'kept' THEN round(exact, 2)::DECIMAL(10, 2) END AS kept_salary,
        ('0x' || md5('42|salary|' || employee_id)[:13])::BIGINT / 2 ** 52 AS draw,
        floor(draw * ((band_max - band_min) * 100 + 1))::BIGINT * 0.01 + band_min AS drawn_salary,
        CASE WHEN salary IS NOT NULL
            THEN coalesce(kept_salary, drawn_salary)::DECIMAL(10, 2) END AS repaired_salary
    FROM first_employees e LEFT JOIN bands USING (job_title)
),
placed_employees AS (
    SELECT
        e.*,
        known.department_id IS NULL AS department_repaired,
        coalesce(known.department_id, drawn.department_id) AS repaired_department
    FROM employees e
    LEFT JOIN first_departments known ON known.department_id = e.department_id
    LEFT JOIN (
        SELECT department_id, row_number() OVER (ORDER BY department_id) - 1 AS place,
            count(*) OVER () AS places
        FROM first_departments
    ) drawn ON place = floor(
        ('0x' || md5('42|department|' || employee_id)[:13])::BIGINT / 2 ** 52 * places
    )
),
instructors AS (
    SELECT employee_id FROM first_employees WHERE regexp_matches(job_title, 'Professor|Lecturer')
),
review_days AS (
    SELECT date_key FROM dates WHERE date >= DATE '2023-12-31' AND month IN (3, 6, 9, 12)
),
posting_days AS (SELECT date_key FROM dates WHERE year >= 2020),
screened_enrolments AS (
    SELECT DISTINCT *, CASE
        WHEN (date_key IN (SELECT date_key FROM dates)) IS NOT TRUE THEN 'date'
        WHEN (student_id IN (SELECT student_id FROM first_students)) IS NOT TRUE THEN 'student'
        WHEN (course_id IN (SELECT course_id FROM raw_courses)) IS NOT TRUE THEN 'course'
        WHEN (employee_id IN (SELECT employee_id FROM raw_employees)) IS NOT TRUE THEN 'employee'
        WHEN employee_id NOT IN (FROM instructors) AND EXISTS (FROM instructors) THEN 'not_teaching'
    END AS reason
    FROM enrolments
),
screened_reviews AS (
    SELECT DISTINCT *, CASE
        WHEN (date_key IN (SELECT date_key FROM dates)) IS NOT TRUE THEN 'date'
        WHEN (employee_id IN (SELECT employee_id FROM raw_employees)) IS NOT TRUE THEN 'employee'
        WHEN date_key NOT IN (FROM review_days) AND EXISTS (FROM review_days) THEN 'period'
    END AS reason
    FROM staff_reviews
),
screened_postings AS (
    SELECT DISTINCT *, CASE
        WHEN (date_key IN (SELECT date_key FROM dates)) IS NOT TRUE THEN 'date'
        WHEN (account_id IN (SELECT account_id FROM raw_accounts)) IS NOT TRUE THEN 'account'
        WHEN (department_id IN (SELECT department_id FROM department_docs)) IS NOT TRUE
            THEN 'department'
        WHEN (vendor_id IN (SELECT vendor_id FROM raw_vendors)) IS NOT TRUE THEN 'vendor'
        WHEN date_key NOT IN (FROM posting_days) AND EXISTS (FROM posting_days) THEN 'period'
    END AS reason
    FROM postings
),
graded_enrolments AS (
    SELECT
        e.*, repaired_hours,
        base_grade + CASE WHEN number < 200 THEN 5 WHEN number >= 400 THEN -5 ELSE 0 END
            + if(age > 25, 3, 0) AS points,
        CASE WHEN points < 0 THEN 0 WHEN points > 100 THEN 100 ELSE points END AS grade,
        grade + attendance_delta AS presence
    FROM screened_enrolments e JOIN students USING (student_id) JOIN courses USING (course_id)
    WHERE reason IS NULL
),
rated_reviews AS (
    SELECT
        r.*,
        base_rating + if(hired <= DATE '2020-12-12', 0.3, 0)
            + if(job_title LIKE '%Professor%', 0.2, 0) AS points,
        CASE WHEN points < 1 THEN 1 WHEN points > 5 THEN 5 ELSE points END AS rating
    FROM screened_reviews r JOIN employees USING (employee_id)
    WHERE reason IS NULL
),
finance_facts AS (
    SELECT
        posting_id, row_number() OVER (ORDER BY posting_id) AS record_id,
        date_key, account_id, department_id, vendor_id,
        if(account_type IN ('Asset', 'Liability', 'Equity', 'Revenue'), 'Revenue', 'Expense')
            AS transaction_type,
        round(base_amount * if(department_name IN ('Finance', 'Administration'), 1.5, 1.0), 2)
            ::DECIMAL(16, 2) AS amount,
        transaction_type || ' for ' || category || ' - ' || vendor_name AS description,
        'REF' || reference_no AS reference_number
    FROM screened_postings
    JOIN first_accounts USING (account_id)
    JOIN departments USING (department_id)
    JOIN vendors USING (vendor_id)
    WHERE reason IS NULL
),
dated_results AS (FROM academic_records JOIN dates USING (date_key) WHERE date IS NOT NULL),
dated_finance AS (FROM finance_records JOIN dates USING (date_key) WHERE date IS NOT NULL)
