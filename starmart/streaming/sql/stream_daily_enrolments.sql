SELECT
    make_timestamp(epoch_us(recorded_at))::DATE AS day, count(*) AS enrolment_count,
    count(*) FILTER (discounted) AS discounted_count, avg(base_grade) AS avg_base_grade
FROM (SELECT DISTINCT * FROM enrolments)
GROUP BY ALL
