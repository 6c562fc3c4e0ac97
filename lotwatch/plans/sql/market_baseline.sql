-- Lower median (the ceil(n/2)-th smallest price) and count of each group of identical cars
-- with at least five listings.
SELECT brand, model, year, transmission, fuel_type,
       list_sort(list(price))[(count(*) + 1) // 2] AS median_price,
       count(*) AS total_cars_in_market
FROM listings
GROUP BY brand, model, year, transmission, fuel_type
HAVING count(*) >= 5
