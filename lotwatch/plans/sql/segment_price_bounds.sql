-- Number, lowest and highest price of the lightly used listings of each budget band.
WITH used AS (
    SELECT *,
           CASE WHEN price <= 300000000 THEN '1. Dưới 300 Tr'
                WHEN price <= 500000000 THEN '2. Từ 300 - 500 Tr'
                WHEN price <= 700000000 THEN '3. Từ 500 - 700 Tr'
                ELSE '4. Trên 700 Tr' END AS budget_segment,
           2026 - year + 1 AS age
    FROM listings
)
SELECT budget_segment, count(*) AS listings, min(price) AS min_price, max(price) AS max_price
FROM used
WHERE (CASE WHEN age > 0 THEN km_driven / age ELSE 0.0 END) < 20000
GROUP BY budget_segment
