SELECT employee_id, review_id, date_key, base_rating
FROM staff_reviews
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY recorded_at DESC, review_id DESC) = 1
