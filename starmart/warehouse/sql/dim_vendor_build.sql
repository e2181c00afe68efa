SELECT
    vendor_id, vendor_name, vendor_type,
    (SELECT titled FROM tidy WHERE raw = contact_person) AS contact_person,
    phone,
    (SELECT lower(stripped) FROM tidy WHERE raw = email) AS email
FROM vendors
