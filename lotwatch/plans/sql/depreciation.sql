-- Each kept model year paired with the next older kept year of its car line, with the
-- yearly loss relative to the newer median, two decimals, halves away from zero.
WITH yearly AS (
    SELECT brand, model, transmission, fuel_type, year,
           list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM listings
    GROUP BY brand, model, transmission, fuel_type, year
    HAVING count(*) >= 3
), paired AS (
    SELECT *,
           lead(year) OVER w AS older_year,
           lead(median_price) OVER w AS older_price
    FROM yearly
    WINDOW w AS (PARTITION BY brand, model, transmission, fuel_type ORDER BY year DESC)
)
SELECT brand, model, transmission, fuel_type, year, median_price, older_year, older_price,
       CAST(year - older_year AS INTEGER) AS year_gap,
       CASE WHEN year - older_year > 0 AND median_price > 0
            THEN sign(median_price - older_price)
                 * ((abs(median_price - older_price) * 20000 + median_price * (year - older_year))
                    // (median_price * (year - older_year) * 2)) / 100
            ELSE 0.0 END AS depreciation_per_year_pct
FROM paired
WHERE older_year IS NOT NULL
