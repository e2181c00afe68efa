SELECT * FROM finance_facts
