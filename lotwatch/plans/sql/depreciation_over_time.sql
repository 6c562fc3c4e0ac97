-- Lower median price per month, car line and model year of at least three ads, against the latest earlier such month.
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
), monthly AS (
    SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS month FROM valid
    QUALIFY row_number() OVER (PARTITION BY month, link ORDER BY fetched_at DESC, clean_title NULLS LAST, price, km_driven, brand, model, year, location, transmission, fuel_type) = 1
), medians AS (
    SELECT month, brand, model, transmission, fuel_type, year, count(*) AS ads,
           list_sort(list(price))[CAST(ceil(count(*) / 2.0) AS INTEGER)] AS median_price
    FROM monthly GROUP BY ALL HAVING count(*) >= 3
), paired AS (
    SELECT *, lag(month) OVER w AS previous_month, lag(median_price) OVER w AS previous_price
    FROM medians WINDOW w AS (PARTITION BY brand, model, transmission, fuel_type, year ORDER BY month)
)
SELECT *, CAST(round((median_price - previous_price)::DECIMAL(38, 10) * 100 / previous_price, 2) AS DOUBLE) AS change_pct FROM paired
