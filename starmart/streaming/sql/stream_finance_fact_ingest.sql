SELECT posting_id, date_key, account_id, department_id, vendor_id, transaction_type, amount
FROM finance_facts
