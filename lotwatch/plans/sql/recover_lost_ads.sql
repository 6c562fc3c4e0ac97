-- Ads of the price state with a web link and a price in range that are in no raw batch and no listing.
WITH priced AS (
    SELECT link, TRY_CAST(regexp_extract(replace(replace(price_text, '.', ''), ' đ', ''), '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT) AS price
    FROM price_state
), arrived AS (
    SELECT regexp_replace(link, '^https?:', '') AS name FROM raw_ads WHERE link IS NOT NULL
    UNION SELECT regexp_replace(link, '^https?:', '') FROM listings WHERE link IS NOT NULL
)
SELECT link, price FROM priced
WHERE regexp_matches(link, '^https?://') AND price BETWEEN 50000000 AND 5000000000
  AND regexp_replace(link, '^https?:', '') NOT IN (SELECT name FROM arrived)
