-- Lower median price and count per car line and model year, groups of three or more.
SELECT brand, model, transmission, fuel_type, year,
       list_sort(list(price))[(count(*) + 1) // 2] AS median_price,
       count(*) AS total_cars
FROM listings
GROUP BY brand, model, transmission, fuel_type, year
HAVING count(*) >= 3
