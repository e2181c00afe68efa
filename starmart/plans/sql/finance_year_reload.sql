SELECT year, count(*) AS record_count, sum(amount) AS total_amount
FROM finance_records LEFT JOIN dates USING (date_key)
GROUP BY ALL
