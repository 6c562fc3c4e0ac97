-- Rows, distinct links, valid rows and distinct valid links of every raw batch.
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
), flagged AS (
    SELECT batch_id, link,
           length(location) > 0 AND regexp_matches(link, '^https?://')
           AND price BETWEEN 50000000 AND 5000000000 AND km_driven > 0
           AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
           AND transmission IS NOT NULL AND fuel_type IS NOT NULL AS ok
    FROM typed
)
SELECT batch_id, count(*) AS raw_rows, count(DISTINCT link) AS distinct_links,
       count(*) FILTER (WHERE ok) AS valid_rows, count(DISTINCT link) FILTER (WHERE ok) AS valid_links
FROM flagged
GROUP BY batch_id
