-- The addresses that each parcel with missing ones has to offer, and which of them fills.
WITH lacking AS (
    SELECT parcel_id, count(*) AS n_missing FROM property_sales
    WHERE parcel_id IS NOT NULL AND property_address IS NULL
    GROUP BY ALL
),
offered AS (
    SELECT parcel_id, property_address AS donor_address, count(*) AS n_donors,
           min(unique_id) AS first_donor_id,
           row_number() OVER (PARTITION BY parcel_id ORDER BY property_address) = 1 AS is_first
    FROM property_sales
    WHERE property_address IS NOT NULL
    GROUP BY parcel_id, property_address
)
SELECT parcel_id, n_missing, donor_address, coalesce(n_donors, 0) AS n_donors, first_donor_id,
       coalesce(is_first, false) AS is_chosen
FROM lacking
LEFT JOIN offered USING (parcel_id)
