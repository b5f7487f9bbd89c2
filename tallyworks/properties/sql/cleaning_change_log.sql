-- Every fill, recoding and removal that cleaning makes.
WITH filled AS (
    SELECT * REPLACE (
        CASE WHEN property_address IS NULL AND parcel_id IS NOT NULL
             THEN min(property_address) OVER (PARTITION BY parcel_id)
             ELSE property_address END AS property_address)
    FROM property_sales
)
SELECT unique_id, 'flag_recoded' AS change, sold_as_vacant AS old_value,
       if(sold_as_vacant IN ('Y', 'y'), 'Yes', 'No') AS new_value, NULL::BIGINT AS kept_id
FROM property_sales
WHERE sold_as_vacant IN ('Y', 'y', 'N', 'n')
UNION ALL
SELECT unique_id, 'address_filled', NULL, filled.property_address, NULL
FROM property_sales raw
JOIN filled USING (unique_id)
WHERE raw.property_address IS DISTINCT FROM filled.property_address
UNION ALL
SELECT unique_id, 'duplicate_removed', NULL, NULL, min(unique_id) OVER same_sale AS kept_id
FROM filled
WINDOW same_sale AS (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference)
QUALIFY kept_id < unique_id
