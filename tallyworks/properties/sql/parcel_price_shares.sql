-- Each parcel's equal share of the price of its deed.
WITH parcels AS (
    SELECT min(unique_id) AS unique_id, parcel_id, legal_reference, max(sale_price) AS price,
           if(trim(legal_reference, ' ') <> '', NULL, property_sales.unique_id) AS on_its_own
    FROM property_sales
    GROUP BY parcel_id, legal_reference, on_its_own
)
SELECT unique_id, parcel_id, legal_reference, max(price) OVER deed AS sale_price,
       count(*) OVER deed AS n_parcels, sale_price / n_parcels AS parcel_price
FROM parcels
WINDOW deed AS (PARTITION BY legal_reference, on_its_own)
