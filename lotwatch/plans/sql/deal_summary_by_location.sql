-- Listings per deal label in each location.
WITH base AS (
    SELECT brand, model, year, transmission, fuel_type,
           list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM listings
    GROUP BY brand, model, year, transmission, fuel_type
    HAVING count(*) >= 5
), priced AS (
    SELECT l.*, b.median_price,
           sign(l.price - b.median_price) * ((abs(l.price - b.median_price) * 2000 + b.median_price) // (b.median_price * 2)) / 10
               AS diff_percentage,
           CASE WHEN 100 * l.price <= 85 * b.median_price THEN 'Great Deal (>15% cheaper)'
                WHEN 100 * l.price <= 95 * b.median_price THEN 'Good Price (5-15% cheaper)'
                WHEN 100 * l.price >= 115 * b.median_price THEN 'Overpriced (>15% more)'
                ELSE 'Market Price' END AS deal_label
    FROM listings l JOIN base b USING (brand, model, year, transmission, fuel_type)
)
SELECT location, deal_label, count(*) AS listings FROM priced GROUP BY location, deal_label
