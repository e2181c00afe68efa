SELECT
    feed, year(recorded_on)::INT AS year, month(recorded_on)::INT AS month,
    count(*) AS deliveries, count(DISTINCT id) AS events,
    count(DISTINCT id) FILTER (recorded_on - date > 7) AS late_events,
    max(recorded_on - date)::INT AS max_delay_days
FROM (
    SELECT *, make_timestamp(epoch_us(recorded_at))::DATE AS recorded_on
    FROM (
        SELECT 'enrolments' AS feed, enrolment_id AS id, date_key, recorded_at FROM enrolments
        UNION ALL SELECT 'staff_reviews', review_id, date_key, recorded_at FROM staff_reviews
        UNION ALL SELECT 'postings', posting_id, date_key, recorded_at FROM postings
    )
)
LEFT JOIN (SELECT date_key, date FROM dates) USING (date_key)
GROUP BY ALL
