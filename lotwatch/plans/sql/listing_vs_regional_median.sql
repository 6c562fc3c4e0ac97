-- Each listing against the lower median of its brand and model in its location.
WITH stats AS (
    SELECT location, brand, model, list_sort(list(price))[(count(*) + 1) // 2] AS regional_median_price
    FROM listings GROUP BY location, brand, model HAVING count(*) >= 5
)
SELECT l.link, l.location, l.price, s.regional_median_price,
       sign(l.price - s.regional_median_price) * ((abs(l.price - s.regional_median_price) * 2000 + s.regional_median_price) // (s.regional_median_price * 2)) / 10 AS diff_percentage
FROM listings l JOIN stats s USING (location, brand, model)
