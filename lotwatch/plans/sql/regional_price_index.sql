-- Lower median price per location and model year (groups of five or more) against the lower
-- median of all listings of that model year, as an index.
WITH regional AS (
    SELECT location, year, count(*) AS listings, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM listings GROUP BY location, year HAVING count(*) >= 5
), national AS (
    SELECT year, list_sort(list(price))[(count(*) + 1) // 2] AS national_median_price
    FROM listings GROUP BY year
)
SELECT r.location, r.year, r.listings, r.median_price, n.national_median_price,
       (r.median_price * 2000 + n.national_median_price) // (n.national_median_price * 2) / 10
           AS price_index
FROM regional r JOIN national n USING (year)
