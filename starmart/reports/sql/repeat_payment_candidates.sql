SELECT
    record_id, lag(record_id) OVER bill AS previous_record_id, vendor_id, amount,
    (date - lag(date) OVER bill)::INT AS days_apart
FROM dated_finance
WHERE transaction_type = 'Expense'
    AND vendor_id IS NOT NULL AND amount IS NOT NULL AND reference_number IS NOT NULL
WINDOW bill AS (PARTITION BY vendor_id, amount, reference_number ORDER BY date, record_id)
QUALIFY days_apart <= 14
