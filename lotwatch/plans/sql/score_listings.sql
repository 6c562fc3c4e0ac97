-- Age, usage and value scores of every lightly used listing; the value score uses the
-- lowest and highest price of the listing's band among lightly used listings.
WITH used AS (
    SELECT *,
           CASE WHEN price <= 300000000 THEN '1. Dưới 300 Tr'
                WHEN price <= 500000000 THEN '2. Từ 300 - 500 Tr'
                WHEN price <= 700000000 THEN '3. Từ 500 - 700 Tr'
                ELSE '4. Trên 700 Tr' END AS budget_segment,
           CAST(2026 - year + 1 AS INTEGER) AS age
    FROM listings
), kpy AS (
    SELECT *, CASE WHEN age > 0 THEN km_driven / age ELSE 0.0 END AS km_per_year FROM used
), kept AS (
    SELECT *, min(price) OVER (PARTITION BY budget_segment) AS lo, max(price) OVER (PARTITION BY budget_segment) AS hi
    FROM kpy WHERE km_per_year < 20000
), scored AS (
    SELECT link, budget_segment, age, km_per_year,
           CAST(CASE WHEN age >= 10 THEN 0 ELSE 40 - 4 * age END AS INTEGER) AS score_year,
           CASE WHEN km_per_year <= 5000 THEN 40.0
                ELSE sign(age * 20000 - km_driven) * ((abs(age * 20000 - km_driven) * 800 + age * 15000) // (age * 30000)) / 10
           END AS score_usage,
           CASE WHEN hi = lo THEN 10.0
                ELSE ((hi - price) * 400 + (hi - lo)) // ((hi - lo) * 2) / 10
           END AS score_value
    FROM kept
)
SELECT *, score_year + score_usage + score_value AS total_score FROM scored
