-- Valid raw rows, one per link: the latest fetch, then the first row in ascending order of
-- all listing columns (missing values last).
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
), valid AS (
    SELECT * FROM typed
    WHERE length(location) > 0 AND regexp_matches(link, '^https?://')
      AND price BETWEEN 50000000 AND 5000000000 AND km_driven > 0
      AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
      AND transmission IS NOT NULL AND fuel_type IS NOT NULL
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, clean_title NULLS LAST, price, km_driven, brand, model, year, location, transmission, fuel_type) = 1
)
SELECT link, clean_title AS title, price, km_driven, brand, model, year, location, transmission, fuel_type FROM latest
