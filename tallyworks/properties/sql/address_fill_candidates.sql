-- Each sale without an address next to every other sale of its parcel.
SELECT sale.unique_id, sale.parcel_id, sale.property_address,
       donor.unique_id AS donor_unique_id, donor.parcel_id AS donor_parcel_id,
       donor.property_address AS donor_address, donor.property_address AS filled_address
FROM property_sales sale
JOIN property_sales donor USING (parcel_id)
WHERE sale.property_address IS NULL AND donor.unique_id <> sale.unique_id
