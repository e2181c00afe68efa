SELECT transaction_type, sum(amount) AS total_amount FROM finance_records GROUP BY ALL
