-- Each ad with the most similar earlier ad for the same car in the same province, by words shared between titles.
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
), posted AS (
    SELECT link, fetched_at, price, km_driven, brand, model, year, location, transmission, fuel_type,
           list_distinct(string_split(lower(clean_title), ' ')) AS words, clean_title
    FROM valid QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at, clean_title NULLS LAST, price, km_driven, brand, model, year, location, transmission, fuel_type) = 1
), pairs AS (
    SELECT b.link, a.link AS previous_link, b.fetched_at AS posted_at, a.fetched_at AS previous_posted_at,
           b.price, a.price AS previous_price, len(list_intersect(a.words, b.words)) AS shared,
           len(a.words) + len(b.words) - shared AS together
    FROM posted a JOIN posted b USING (brand, model, year, location, transmission, fuel_type)
    WHERE a.fetched_at < b.fetched_at AND b.km_driven - a.km_driven BETWEEN 0 AND 1000
      AND replace(a.link, 'http:', 'https:') <> replace(b.link, 'http:', 'https:')
      AND a.clean_title <> '' AND b.clean_title <> ''
)
SELECT link, previous_link, shared / together AS similarity, posted_at, previous_posted_at, price, previous_price
FROM pairs WHERE shared * 10 >= together * 6
QUALIFY row_number() OVER (PARTITION BY link ORDER BY shared / together DESC, previous_posted_at DESC, previous_link) = 1
