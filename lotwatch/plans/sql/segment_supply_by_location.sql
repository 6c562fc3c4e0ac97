-- Listings per budget band in each location and their share of the location's listings.
WITH banded AS (
    SELECT location,
           CASE WHEN price <= 300000000 THEN '1. Dưới 300 Tr'
                WHEN price <= 500000000 THEN '2. Từ 300 - 500 Tr'
                WHEN price <= 700000000 THEN '3. Từ 500 - 700 Tr'
                ELSE '4. Trên 700 Tr' END AS budget_segment
    FROM listings
), counts AS (
    SELECT location, budget_segment, count(*) AS listings FROM banded GROUP BY location, budget_segment
)
SELECT location, budget_segment, listings,
       CAST(round(CAST(CAST(listings / sum(listings) OVER (PARTITION BY location) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 1)
            AS DOUBLE) AS share_pct
FROM counts
