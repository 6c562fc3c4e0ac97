-- Listings after loading every raw batch in batch order: per batch one survivor per link;
-- a new link keeps the columns of its first batch, and every link the price of its last.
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
), survivors AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY batch_id, link ORDER BY fetched_at DESC, clean_title NULLS LAST, price, km_driven, brand, model, year, location, transmission, fuel_type) = 1
), firsts AS (
    SELECT * FROM survivors QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_id) = 1
), lasts AS (
    SELECT link, price FROM survivors QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_id DESC) = 1
), source AS (
    SELECT f.link, f.clean_title AS title, l.price, f.km_driven, f.brand, f.model, f.year, f.location,
           f.transmission, f.fuel_type
    FROM firsts f JOIN lasts l USING (link)
)
SELECT t.link, t.title, coalesce(s.price, t.price) AS price, t.km_driven, t.brand, t.model, t.year,
       t.location, t.transmission, t.fuel_type
FROM listings t LEFT JOIN source s USING (link)
UNION ALL
SELECT s.link, s.title, s.price, s.km_driven, s.brand, s.model, s.year, s.location, s.transmission, s.fuel_type
FROM source s ANTI JOIN listings t USING (link)
