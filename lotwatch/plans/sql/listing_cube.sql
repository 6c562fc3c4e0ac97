-- Listing count and lower median price for every subset of location, brand and fuel.
SELECT location, brand, fuel_type, count(*) AS listings,
       list_sort(list(price))[(count(*) + 1) // 2] AS median_price
FROM listings
GROUP BY CUBE (location, brand, fuel_type)
