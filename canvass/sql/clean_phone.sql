-- uses: leads
SELECT DISTINCT phone, phone_clean,
    (replace(phone_clean, '+91', '') NOT LIKE '1800%' AND replace(phone_clean, '+91', '') NOT LIKE '1860%') AS has_phone,
    regexp_full_match(phone_clean, '\+91[0-9]{10}') AS well_formed
FROM stg_raw WHERE phone IS NOT NULL
