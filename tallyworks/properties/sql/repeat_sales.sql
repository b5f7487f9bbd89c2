-- Holding time and price change between each parcel's consecutive sales.
WITH counted AS (
    SELECT unique_id, parcel_id, sale_date::DATE AS day, sale_price
    FROM property_sales
    WHERE parcel_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price > 0
    QUALIFY unique_id = min(unique_id) OVER (PARTITION BY parcel_id, day)
)
SELECT later.unique_id, later.parcel_id, earlier.unique_id AS previous_id,
       (later.day - earlier.day)::INT AS days_held, later.sale_price / earlier.sale_price AS price_ratio
FROM counted later
ASOF JOIN counted earlier ON earlier.parcel_id = later.parcel_id AND earlier.day < later.day
