WITH arrivals AS (
    SELECT *, ceil(4 * row_number() OVER (own ORDER BY id) / count(*) OVER own)::INT AS load
    FROM (
        SELECT 'enrolments' AS input, enrolment_id AS id FROM enrolments
        UNION SELECT 'staff_reviews', review_id FROM staff_reviews
        UNION SELECT 'postings', posting_id FROM postings
        UNION SELECT 'students', src_seq FROM raw_students
        UNION SELECT 'courses', src_seq FROM raw_courses
        UNION SELECT 'vendors', src_seq FROM raw_vendors
    )
    WINDOW own AS (PARTITION BY input)
),
-- Every stored event, once for each row that it has to wait for.
needs (feed, event_id, measure, input, id) AS (
    SELECT 'postings', posting_id, amount, 'vendors', src_seq
    FROM finance_facts JOIN first_vendors USING (vendor_id)
    UNION ALL SELECT 'enrolments', enrolment_id, round(grade, 1), 'students', src_seq
    FROM graded_enrolments JOIN first_students USING (student_id)
    UNION ALL SELECT 'enrolments', enrolment_id, round(grade, 1), 'courses', src_seq
    FROM graded_enrolments JOIN first_courses USING (course_id)
    UNION ALL SELECT 'staff_reviews', review_id, round(rating, 1), 'staff_reviews', review_id
    FROM rated_reviews
),
stored AS (
    SELECT
        feed, event_id, measure, own.load AS arrived_load,
        max(greatest(own.load, needed.load)) AS stored_load
    FROM needs JOIN arrivals needed USING (input, id)
    JOIN arrivals own ON own.input = feed AND own.id = event_id
    GROUP BY ALL
)
SELECT
    feed, event_id, arrived_load, stored_load,
    row_number() OVER (PARTITION BY feed ORDER BY stored_load, event_id) AS record_id,
    measure::DECIMAL(16, 2) AS measure
FROM stored
