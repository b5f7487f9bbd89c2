-- Each record's position among the records of the same sale.
SELECT *, (row_number() OVER same_sale)::INT AS row_num
FROM property_sales
WINDOW same_sale AS (
    PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
    ORDER BY unique_id)
