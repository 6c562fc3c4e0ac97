-- Brand and model keys (lower case, single spaces) spelled in two or more ways.
SELECT trim(regexp_replace(lower(brand), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS brand_key, trim(regexp_replace(lower(model), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS model_key,
       list_sort(list(DISTINCT brand || '|' || model)) AS variants, count(*) AS listings
FROM listings
GROUP BY ALL
HAVING count(DISTINCT brand || '|' || model) >= 2
