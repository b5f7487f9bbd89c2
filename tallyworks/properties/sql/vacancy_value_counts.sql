-- How often each raw spelling of the vacancy flag occurs; null is listed with 0.
SELECT sold_as_vacant, if(sold_as_vacant IS NULL, 0, count(*)) AS n
FROM property_sales
GROUP BY sold_as_vacant
ORDER BY n
