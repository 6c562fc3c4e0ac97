-- Listings sharing brand and model (case and spacing ignored), year, mileage, gearbox, fuel
-- and location with at least one other listing.
WITH signed AS (
    SELECT link, price, trim(regexp_replace(lower(brand), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS b, trim(regexp_replace(lower(model), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS m,
           year, km_driven, transmission, fuel_type, location
    FROM listings
)
SELECT link,
       count(*) OVER w AS group_size,
       min(link) OVER w AS first_link,
       max(price) OVER w - min(price) OVER w AS price_spread
FROM signed
WINDOW w AS (PARTITION BY b, m, year, km_driven, transmission, fuel_type, location)
QUALIFY count(*) OVER w >= 2
