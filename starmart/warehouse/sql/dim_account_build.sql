SELECT
    account_id, account_code, account_name,
    if(account_type IN ('Asset', 'Liability', 'Equity', 'Revenue'), account_type, 'Expense')
        AS account_type,
    category
FROM first_accounts
