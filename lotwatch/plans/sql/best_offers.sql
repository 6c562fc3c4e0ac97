-- Listings that no listing of the same car line beats on price, mileage and year together.
WITH rows AS (SELECT * FROM listings WHERE year <= 2026)
SELECT link, brand, model, transmission, fuel_type, year, km_driven, price, location
FROM rows b
WHERE NOT EXISTS (
    SELECT 1 FROM rows a
    WHERE a.brand = b.brand AND a.model = b.model AND a.transmission = b.transmission AND a.fuel_type = b.fuel_type
      AND a.price <= b.price AND a.km_driven <= b.km_driven AND a.year >= b.year
      AND (a.price < b.price OR a.km_driven < b.km_driven OR a.year > b.year)
)
