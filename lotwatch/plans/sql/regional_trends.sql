-- Top three brand and model pairs by listing count in each location; ties share a rank.
WITH stats AS (
    SELECT location, brand, model,
           count(*) AS total_listings,
           list_sort(list(price))[(count(*) + 1) // 2] AS regional_median_price
    FROM listings
    GROUP BY location, brand, model
    HAVING count(*) >= 5
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY location ORDER BY total_listings DESC) AS INTEGER) AS rank_in_region
    FROM stats
)
SELECT location, rank_in_region, brand, model, total_listings, regional_median_price
FROM ranked
WHERE rank_in_region <= 3
