-- The sales after all cleaning steps.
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
SELECT unique_id, parcel_id, sale_price, legal_reference,
       CASE upper(sold_as_vacant) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       land_use, acreage, year_built, bedrooms, sale_date::DATE AS sale_date_converted,
       split_part(property_address, ',', 1) AS property_split_address,
       CASE WHEN contains(property_address, ',')
            THEN regexp_replace(property_address, '^[^,]*,', '') END AS property_split_city,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-3], '') END AS owner_split_address,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-2], '') END AS owner_split_city,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-1], '') END AS owner_split_state,
       row_num
FROM (SELECT *, regexp_split_to_array(owner_address, '[,.]') AS pieces FROM kept)
