-- Links absent from listings, counted on the day, brand and model of their first valid row.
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
), firsts AS (
    SELECT * FROM valid
    WHERE link NOT IN (SELECT link FROM listings)
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at ASC, batch_id ASC NULLS LAST, fetched_at ASC NULLS LAST, link ASC NULLS LAST, title ASC NULLS LAST, price_text ASC NULLS LAST, address ASC NULLS LAST, mileage_text ASC NULLS LAST, origin ASC NULLS LAST, car_condition ASC NULLS LAST, brand ASC NULLS LAST, model ASC NULLS LAST, mfg_year_text ASC NULLS LAST, gearbox ASC NULLS LAST, fuel ASC NULLS LAST, body_type ASC NULLS LAST, seats_text ASC NULLS LAST) = 1
)
SELECT CAST(fetched_at AS DATE) AS day, brand, model, count(*) AS new_links
FROM firsts
GROUP BY ALL
