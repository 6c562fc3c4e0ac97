-- Raw rows that break a listing rule, with the first rule broken.
WITH typed AS (
    SELECT r.*,
           TRY_CAST(regexp_extract(replace(replace(price_text, '.', ''), ' đ', ''), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT) AS price,
           coalesce(TRY_CAST(regexp_extract(mileage_text, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT), 0) AS km_driven,
           TRY_CAST(regexp_extract(mfg_year_text, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS year,
           trim(regexp_extract(address, '([^,]*)$', 1), ' ') AS location,
           trim(regexp_replace(regexp_replace(regexp_replace(title, '[\r\n]+', ' ', 'g'),
                '[^\p{L}\p{N}\t\n\x0B\f\r ]', '', 'g'), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS clean_title,
           gearbox AS transmission, fuel AS fuel_type
    FROM raw_ads r
), reasons AS (
    SELECT batch_id, fetched_at, link,
           CASE WHEN location IS NULL OR length(location) = 0 THEN 'location'
                WHEN link IS NULL OR NOT regexp_matches(link, '^https?://') THEN 'link'
                WHEN price IS NULL OR price NOT BETWEEN 50000000 AND 5000000000 THEN 'price'
                WHEN km_driven <= 0 THEN 'mileage'
                WHEN brand IS NULL OR model IS NULL OR year IS NULL OR transmission IS NULL OR fuel_type IS NULL
                    THEN 'missing' END AS reason
    FROM typed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
