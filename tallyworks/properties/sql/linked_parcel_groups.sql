-- Every parcel with the group that chains of shared deeds tie it to.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.parcel_id AS origin, b.parcel_id AS target
    FROM property_sales a
    JOIN property_sales b USING (legal_reference)
    WHERE trim(legal_reference, ' ') <> '' AND a.parcel_id <> b.parcel_id
),
reachable AS (
    SELECT DISTINCT parcel_id, parcel_id AS reached FROM property_sales WHERE parcel_id IS NOT NULL
    UNION
    SELECT parcel_id, target FROM reachable JOIN links ON origin = reached
)
SELECT parcel_id, min(reached) AS group_id, count(*) AS n_parcels FROM reachable GROUP BY parcel_id
