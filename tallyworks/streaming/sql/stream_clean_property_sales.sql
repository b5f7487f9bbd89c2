-- The sales with filled addresses and without duplicates.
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
SELECT unique_id, parcel_id, property_address, sale_date::DATE AS sale_date_converted,
       sale_price, legal_reference,
       CASE upper(sold_as_vacant) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant
FROM kept
