-- The sales with one-letter vacancy flags spelled out.
SELECT * REPLACE (
    CASE upper(sold_as_vacant) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant)
FROM property_sales
