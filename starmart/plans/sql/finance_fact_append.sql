SELECT posting_id, record_id + (SELECT coalesce(max(record_id), 0) FROM finance_records) AS record_id
FROM finance_facts
