-- Re-pricings that cut an ad's valid price by at least ten percent, with the cut in percent.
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
), changes AS (
    SELECT link, fetched_at, old_price, new_price FROM (
        SELECT link, fetched_at, price AS new_price,
               lag(price) OVER (PARTITION BY link ORDER BY fetched_at, price) AS old_price
        FROM (SELECT DISTINCT link, fetched_at, price FROM valid)
    ) WHERE old_price IS NOT NULL AND old_price <> new_price
)
SELECT link, fetched_at, old_price, new_price,
       sign(old_price - new_price) * ((abs(old_price - new_price) * 2000 + old_price) // (old_price * 2)) / 10 AS drop_pct
FROM changes
WHERE 100 * new_price <= 90 * old_price
