-- The sales with the last three pieces of the owner's address.
SELECT * EXCLUDE (pieces),
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-3], '') END AS owner_split_address,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-2], '') END AS owner_split_city,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-1], '') END AS owner_split_state
FROM (SELECT *, regexp_split_to_array(owner_address, '[,.]') AS pieces FROM property_sales)
