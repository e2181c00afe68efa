WITH objects AS (
    SELECT src_seq, if(json_valid(extra_fields), extra_fields, NULL) AS document FROM department_docs
)
SELECT
    field.key AS field_name,
    count(DISTINCT src_seq) AS documents,
    count(DISTINCT src_seq) FILTER (field.type IN ('OBJECT', 'ARRAY')) AS nested_documents,
    min(src_seq) AS first_src_seq
FROM objects, LATERAL json_each(document) AS field
WHERE json_type(document) = 'OBJECT'
GROUP BY ALL
