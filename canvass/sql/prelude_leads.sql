docs AS (
    SELECT
        raw_data,
        CAST(ingested_at AS TIMESTAMP) AS ingested_at,
        json_extract_string(raw_data, '$.id') AS place_id,
        json_extract_string(raw_data, '$.displayName.text') AS name,
        json_extract_string(raw_data, '$.formattedAddress') AS address,
        json_extract_string(raw_data, '$.internationalPhoneNumber') AS phone,
        json_extract_string(raw_data, '$.websiteUri') AS website,
        json_extract_string(raw_data, '$.googleMapsUri') AS google_maps_url,
        TRY_CAST(json_extract(raw_data, '$.rating') AS DOUBLE) AS rating,
        TRY_CAST(json_extract(raw_data, '$.userRatingCount') AS BIGINT) AS review_count,
        json_extract_string(raw_data, '$.businessStatus') AS business_status,
        TRY_CAST(json_extract(raw_data, '$.location.latitude') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract(raw_data, '$.location.longitude') AS DOUBLE) AS longitude,
        json_extract_string(raw_data, '$._business_type') AS business_type,
        TRY_CAST(json_extract(raw_data, '$._search_lat') AS DOUBLE) AS search_lat,
        TRY_CAST(json_extract(raw_data, '$._search_lng') AS DOUBLE) AS search_lng,
        json_extract_string(raw_data, '$._h3_index') AS cell_id
    FROM landed_places
),
parts AS (
    SELECT *,
        CASE WHEN address IS NULL THEN NULL ELSE coalesce(string_split(address, ',')[-2], '') END AS p2,
        CASE WHEN address IS NULL THEN NULL ELSE coalesce(string_split(address, ',')[-3], '') END AS p3,
        CASE WHEN address IS NULL THEN NULL ELSE coalesce(string_split(address, ',')[-4], '') END AS p4,
        CASE WHEN address IS NULL THEN NULL ELSE coalesce(string_split(address, ',')[-5], '') END AS p5
    FROM docs
),
stg_raw AS (
    SELECT
        place_id, name,
        CASE WHEN trim(p4, ' ') IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension')
             THEN trim(p5, ' ') ELSE trim(p4, ' ') END AS area,
        trim(p3, ' ') AS city,
        trim(split_part(p2, ' ', 1), ' ') AS state,
        nullif(regexp_extract(address, '[0-9]{6}'), '') AS pincode,
        address, phone, replace(phone, ' ', '') AS phone_clean, website, google_maps_url,
        rating, review_count, business_status, latitude, longitude, business_type,
        search_lat, search_lng, ingested_at, raw_data, cell_id
    FROM parts
),
stg AS (
    SELECT * EXCLUDE (raw_data, cell_id) FROM stg_raw
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY place_id
            ORDER BY ingested_at DESC NULLS FIRST, raw_data ASC NULLS LAST) AS rn
        FROM stg_raw)
    WHERE rn = 1
),
leads AS (
    SELECT * EXCLUDE (raw_data, cell_id),
        (phone_clean IS NOT NULL
         AND replace(phone_clean, '+91', '') NOT LIKE '1800%'
         AND replace(phone_clean, '+91', '') NOT LIKE '1860%') AS has_phone,
        CASE WHEN rating IS NULL OR review_count < 10 THEN 'LOW'
             WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
             WHEN rating >= 4.0 AND review_count >= 10 THEN 'MEDIUM'
             WHEN rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM'
             ELSE 'LOW' END AS priority_tier
    FROM latest
    WHERE business_status IS NOT NULL AND business_status <> 'PERMANENTLY_CLOSED'
),
calls AS (
    SELECT row_number() OVER (ORDER BY
            CASE priority_tier WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END,
            rating DESC NULLS FIRST, review_count DESC NULLS FIRST, place_id ASC NULLS LAST) AS rank,
        place_id, name, area, city, business_type, phone_clean AS phone, rating, review_count,
        priority_tier, website, google_maps_url
    FROM leads WHERE has_phone
)
