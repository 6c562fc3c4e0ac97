-- Each link's valid raw rows in the order they were fetched, one row per run of equal values.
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
), one AS (
    SELECT link, fetched_at, clean_title AS title, price, km_driven, brand, model, year, location, transmission, fuel_type FROM valid
    QUALIFY row_number() OVER (PARTITION BY link, fetched_at ORDER BY clean_title NULLS LAST, price, km_driven, brand, model, year, location, transmission, fuel_type) = 1
), compared AS (
    SELECT *, row(title, price, km_driven, brand, model, year, location, transmission, fuel_type) AS now,
           lag(now) OVER (PARTITION BY link ORDER BY fetched_at) AS before
    FROM one
), starts AS (
    SELECT * FROM compared WHERE before IS NULL OR before IS DISTINCT FROM now
)
SELECT link, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       title, price, km_driven, brand, model, year, location, transmission, fuel_type
FROM starts WINDOW w AS (PARTITION BY link ORDER BY fetched_at)
