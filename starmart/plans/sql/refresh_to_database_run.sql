WITH totals (table_name, load_order, row_count, control_total) AS (
    SELECT 'dim_date', 1, count(*), NULL::DECIMAL(38, 2) FROM dates
    UNION ALL SELECT 'dim_department', 2, count(*), coalesce(sum(budget), 0) FROM first_departments
    UNION ALL SELECT 'dim_account', 3, count(*), NULL FROM first_accounts
    UNION ALL SELECT 'dim_vendor', 4, count(*), NULL FROM first_vendors
    UNION ALL SELECT 'dim_course', 5, count(*), NULL FROM first_courses
    UNION ALL SELECT 'dim_student', 6, count(*), NULL FROM first_students
    UNION ALL SELECT 'dim_employee', 7, count(*), NULL FROM first_employees
    UNION ALL SELECT 'fact_academics', 8, count(*), coalesce(sum(round(grade, 1)::DECIMAL(5, 2)), 0)
        FROM graded_enrolments
    UNION ALL SELECT 'fact_hr_metrics', 9, count(*), coalesce(sum(round(rating, 1)::DECIMAL(3, 2)), 0)
        FROM rated_reviews
    UNION ALL SELECT 'fact_finance', 10, count(*), coalesce(sum(amount), 0) FROM finance_facts
)
SELECT
    table_name, load_order, row_count,
    CASE WHEN load_order > 7 AND row_count > 0 THEN row_count END AS max_record_id,
    control_total::DECIMAL(38, 2) AS control_total
FROM totals
