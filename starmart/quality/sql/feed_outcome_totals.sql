SELECT
    feed, coalesce(reason, 'accepted') AS outcome, count(*) AS deliveries,
    count(DISTINCT id) AS events
FROM (
    SELECT 'enrolments' AS feed, enrolment_id AS id, reason
    FROM enrolments JOIN screened_enrolments USING (enrolment_id)
    UNION ALL
    SELECT 'staff_reviews', review_id, reason
    FROM staff_reviews JOIN screened_reviews USING (review_id)
    UNION ALL
    SELECT 'postings', posting_id, reason FROM postings JOIN screened_postings USING (posting_id)
)
GROUP BY ALL
