-- The sales with the calendar day of each.
SELECT *, sale_date::DATE AS sale_date_converted FROM property_sales
