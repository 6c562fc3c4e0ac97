-- Rows of the listings table breaking each listing rule.
WITH dup AS (
    SELECT coalesce(sum(n), 0) AS v FROM (SELECT link, count(*) AS n FROM listings WHERE link IS NOT NULL GROUP BY link) WHERE n > 1
)
SELECT 'duplicate_link' AS rule, CAST((SELECT v FROM dup) AS BIGINT) AS violations
UNION ALL SELECT 'bad_link', count(*) FILTER (WHERE link IS NULL OR NOT regexp_matches(link, '^https?://')) FROM listings
UNION ALL SELECT 'bad_location', count(*) FILTER (WHERE location IS NULL OR length(trim(location, ' ')) = 0) FROM listings
UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE price IS NULL OR price NOT BETWEEN 50000000 AND 5000000000) FROM listings
UNION ALL SELECT 'bad_mileage', count(*) FILTER (WHERE km_driven IS NULL OR km_driven <= 0) FROM listings
UNION ALL SELECT 'missing_field', count(*) FILTER (WHERE brand IS NULL OR model IS NULL OR year IS NULL
                                                    OR transmission IS NULL OR fuel_type IS NULL) FROM listings
