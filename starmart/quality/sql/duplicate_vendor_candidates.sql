SELECT
    vendor_id, vendor_name,
    min(vendor_id) OVER namesakes AS first_vendor_id, count(*) OVER namesakes AS vendor_count
FROM (SELECT *, regexp_replace(lower(vendor_name), '[^\pL\pM\pN]', '', 'g') AS bare FROM vendors)
WHERE bare <> ''
WINDOW namesakes AS (PARTITION BY bare)
QUALIFY vendor_count > 1
