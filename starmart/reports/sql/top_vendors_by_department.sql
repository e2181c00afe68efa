SELECT
    department_id,
    row_number() OVER (PARTITION BY department_id ORDER BY sum(amount) DESC, vendor_id)::INT
        AS position,
    vendor_id, vendor_name, sum(amount) AS spend,
    spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY department_id), 0) AS spend_share
FROM finance_records JOIN vendors USING (vendor_id)
WHERE transaction_type = 'Expense' AND amount IS NOT NULL AND department_id IS NOT NULL
GROUP BY department_id, vendor_id, vendor_name
QUALIFY position <= 5
