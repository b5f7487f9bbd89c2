-- Sales, vacant sales, total and median price per city and month, after cleaning.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN property_address IS NULL AND parcel_id IS NOT NULL
             THEN min(property_address) OVER (PARTITION BY parcel_id)
             ELSE property_address END AS property_address)
    FROM property_sales
),
kept AS (
    SELECT *, (row_number() OVER same_sale)::INT AS row_num
    FROM filled
    WINDOW same_sale AS (
        PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
        ORDER BY unique_id)
    QUALIFY row_num = 1
)
SELECT nullif(trim(regexp_replace(upper(tail), ' +', ' ', 'g'), ' '), '') AS city,
       date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n_sales,
       count(*) FILTER (lower(sold_as_vacant) IN ('y', 'yes')) AS n_vacant,
       sum(sale_price) AS total_price, median(sale_price) AS median_price
FROM (SELECT *, regexp_extract(property_address, ',([^,]*)$', 1) AS tail FROM kept)
WHERE sale_date IS NOT NULL AND sale_price > 0
GROUP BY ALL
