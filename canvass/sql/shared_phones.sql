-- uses: leads
SELECT phone_clean, count(DISTINCT place_id) AS places, count(DISTINCT trim(name, ' ')) AS names, any_value(has_phone) AS has_phone
FROM leads WHERE place_id IS NOT NULL AND phone_clean IS NOT NULL AND phone_clean <> ''
GROUP BY phone_clean HAVING count(DISTINCT place_id) >= 2
