-- The values that make up at least 0.1% of a text column, with their exact counts.
SELECT column_name, frequent_value,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_values, count(*) AS n_estimate
FROM property_sales
UNPIVOT (frequent_value FOR column_name IN (
    parcel_id, property_address, legal_reference, sold_as_vacant, owner_address, tax_district, land_use))
GROUP BY column_name, frequent_value
QUALIFY n_estimate * 1000 >= n_values
