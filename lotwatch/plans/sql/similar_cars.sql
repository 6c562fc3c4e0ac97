-- The five nearest other listings of each listing's car line, by mileage and 20,000 km for each model year between them.
SELECT a.link, CAST(row_number() OVER w AS INTEGER) AS similarity_rank, b.link AS similar_link,
       abs(a.km_driven - b.km_driven) + 20000 * abs(a.year - b.year) AS distance,
       b.price AS similar_price, b.price - a.price AS price_difference
FROM listings a JOIN listings b USING (brand, model, transmission, fuel_type)
WHERE a.link <> b.link
WINDOW w AS (PARTITION BY a.link ORDER BY abs(a.km_driven - b.km_driven) + 20000 * abs(a.year - b.year), b.link)
QUALIFY similarity_rank <= 5
