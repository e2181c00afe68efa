SELECT
    record_id, employee_id, bonus_amount, round(expected, 2)::DECIMAL(10, 2) AS expected_bonus,
    CASE WHEN bonus_amount = 0 THEN 'unpaid'
        WHEN -bonus_amount BETWEEN low AND high THEN 'reversed'
        WHEN bonus_amount * 0.01 BETWEEN low AND high THEN 'hundredfold' ELSE 'other' END AS finding
FROM (
    SELECT
        *, salary_amount * performance_rating * 0.05 AS expected,
        abs(salary_amount) * 0.0025 + 0.01 AS margin,
        expected - margin AS low, expected + margin AS high
    FROM staff_records
)
WHERE bonus_amount NOT BETWEEN low AND high
