SELECT
    src_seq, department_id, nullif(department_name, '') AS department_name, manager_id, budget,
    nullif(location, '') AS location
FROM department_docs
