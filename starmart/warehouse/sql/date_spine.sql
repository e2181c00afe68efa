SELECT
    strftime(date, '%Y%m%d')::BIGINT AS date_key, date,
    year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
    week(date)::INT AS week, day(date)::INT AS day, dayname(date) AS weekday,
    isodow(date) > 5 AS is_weekend,
    ['Spring', 'Summer', 'Fall'][(month(date) + 3) // 4] || ' ' || year(date) AS semester,
    (strftime(date, '%Y%m%d')::BIGINT IN (SELECT date_key FROM raw_calendar)) IS TRUE AS staged
FROM (SELECT DATE '2025-12-31' - back::INT AS date FROM range(1096) AS days (back))
