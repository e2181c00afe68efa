FROM (
    SELECT 'enrolments' AS feed, enrolment_id AS event_id, reason FROM screened_enrolments
    UNION ALL SELECT 'staff_reviews', review_id, reason FROM screened_reviews
    UNION ALL SELECT 'postings', posting_id, reason FROM screened_postings
)
WHERE reason IS NOT NULL
