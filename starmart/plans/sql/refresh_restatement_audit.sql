WITH old_students AS (
    SELECT student_id, trunc((DATE '2024-12-31' - try_cast(birth_date AS DATE)) / 365.25) AS age
    FROM raw_students
    WHERE regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND age BETWEEN 16 AND 60
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY src_seq) = 1
),
old_days AS (
    SELECT date_key FROM dates WHERE date >= DATE '2022-12-31' AND month IN (3, 6, 9, 12)
),
old_points (fact_table, event_id, points, low, high) AS (
    SELECT DISTINCT
        'fact_academics', enrolment_id,
        base_grade + CASE WHEN number < 200 THEN 5 WHEN number >= 400 THEN -5 ELSE 0 END
            + if(age > 25, 3, 0), 0, 100
    FROM enrolments JOIN dates USING (date_key) JOIN old_students USING (student_id)
    JOIN courses USING (course_id) JOIN first_employees USING (employee_id)
    WHERE employee_id IN (FROM instructors) OR NOT EXISTS (FROM instructors)
    UNION SELECT
        'fact_hr_metrics', review_id,
        base_rating + if(hired <= DATE '2019-12-13', 0.3, 0)
            + if(job_title LIKE '%Professor%', 0.2, 0), 1, 5
    FROM staff_reviews JOIN dates USING (date_key) JOIN employees USING (employee_id)
    WHERE date_key IN (FROM old_days) OR NOT EXISTS (FROM old_days)
),
old_facts AS (
    SELECT
        fact_table, event_id, true AS in_old,
        round(CASE WHEN points < low THEN low WHEN points > high THEN high ELSE points END, 1)
            ::DECIMAL(5, 2) AS old_value
    FROM old_points
),
new_facts (fact_table, event_id, in_new, new_value) AS (
    SELECT 'fact_academics', enrolment_id, true, round(grade, 1)::DECIMAL(5, 2)
    FROM graded_enrolments
    UNION ALL SELECT 'fact_hr_metrics', review_id, true, round(rating, 1)::DECIMAL(5, 2)
    FROM rated_reviews
)
SELECT
    fact_table, event_id,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN old_value IS DISTINCT FROM new_value THEN 'restated' END AS change,
    old_value, new_value
FROM old_facts FULL JOIN new_facts USING (fact_table, event_id)
WHERE change IS NOT NULL
