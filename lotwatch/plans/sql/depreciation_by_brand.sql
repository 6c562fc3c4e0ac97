-- Model-year pairs of the depreciation mart per brand and the mean of their yearly loss.
WITH yearly AS (
    SELECT brand, model, transmission, fuel_type, year,
           list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM listings
    GROUP BY brand, model, transmission, fuel_type, year
    HAVING count(*) >= 3
), paired AS (
    SELECT *, lead(year) OVER w AS older_year, lead(median_price) OVER w AS older_price
    FROM yearly
    WINDOW w AS (PARTITION BY brand, model, transmission, fuel_type ORDER BY year DESC)
), rates AS (
    SELECT brand,
           CASE WHEN year - older_year > 0 AND median_price > 0
                THEN sign(median_price - older_price)
                 * ((abs(median_price - older_price) * 20000 + median_price * (year - older_year))
                    // (median_price * (year - older_year) * 2)) / 100
                ELSE 0.0 END AS rate
    FROM paired WHERE older_year IS NOT NULL
)
SELECT brand, count(*) AS year_pairs,
       CAST(round(CAST(CAST(avg(rate) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean_depreciation_pct
FROM rates GROUP BY brand
