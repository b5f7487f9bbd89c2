-- The sales with the text before and after the address's first comma.
SELECT *, split_part(property_address, ',', 1) AS property_split_address,
       CASE WHEN contains(property_address, ',')
            THEN regexp_replace(property_address, '^[^,]*,', '') END AS property_split_city
FROM property_sales
