SELECT
    course_id, (SELECT upper(stripped) FROM tidy WHERE raw = course_code) AS course_code,
    course_name, department, repaired_hours AS credit_hours,
    valid_hours IS NULL AS credits_repaired, course_level
FROM courses
