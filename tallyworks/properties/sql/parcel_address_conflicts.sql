-- Parcels whose sales disagree on the address.
WITH counts AS (
    SELECT parcel_id, count(*) AS n,
           nullif(trim(regexp_replace(upper(property_address), ' +', ' ', 'g'), ' '), '') AS address
    FROM property_sales
    WHERE parcel_id IS NOT NULL
    GROUP BY ALL
)
SELECT parcel_id, count(address) AS n_addresses,
       first(address ORDER BY n DESC, address) FILTER (address IS NOT NULL) AS top_address,
       max(n) FILTER (address IS NOT NULL) AS n_top,
       coalesce(max(n) FILTER (address IS NULL), 0) AS n_missing
FROM counts
GROUP BY parcel_id
HAVING n_addresses >= 2
