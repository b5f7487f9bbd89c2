-- The sales with each missing address replaced by its parcel's smallest.
SELECT * REPLACE (
    CASE WHEN property_address IS NULL AND parcel_id IS NOT NULL
         THEN min(property_address) OVER (PARTITION BY parcel_id)
         ELSE property_address END AS property_address)
FROM property_sales
