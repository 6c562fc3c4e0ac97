-- Count and lower median price of each brand and model per location, groups of five or more.
SELECT location, brand, model,
       count(*) AS total_listings,
       list_sort(list(price))[(count(*) + 1) // 2] AS regional_median_price
FROM listings
GROUP BY location, brand, model
HAVING count(*) >= 5
