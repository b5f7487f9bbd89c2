-- Owners who now hold several parcels.
WITH latest AS (
    SELECT * FROM property_sales
    WHERE parcel_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY sale_date DESC NULLS LAST, unique_id) = 1
)
SELECT trim(regexp_replace(upper(owner_address), ' +', ' ', 'g'), ' ') AS owner, count(*) AS n_parcels,
       sum(sale_price) AS total_price, max(sale_date)::DATE AS last_bought
FROM latest
WHERE owner <> ''
GROUP BY owner
HAVING n_parcels >= 2
