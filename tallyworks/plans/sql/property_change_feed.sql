-- The differences between the cleaned sales before and after each delivery, each state built in full.
WITH cut AS (
    SELECT line_id, line_text,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM deed_export_lines
    WHERE regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){9}')
),
loaded AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS unique_id, f[2] AS parcel_id, f[3] AS property_address,
           CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|[A-Z][a-z]+ \d\d?, \d{4}')
                THEN try_strptime(f[4], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%B %d, %Y']) END AS sale_date,
           TRY_CAST(regexp_extract(translate(f[5], '$,', ''), '^\d+(\.\d+)?$') AS DOUBLE) AS sale_price,
           f[6] AS legal_reference, f[7] AS sold_as_vacant, f[8] AS owner_address, f[9] AS tax_district
    FROM cut
    WHERE regexp_full_match(f[1], '\d{1,18}')
      AND (f[4] IS NULL OR year(sale_date) > 0)
      AND (f[5] IS NULL OR sale_price IS NOT NULL)
),
deliveries AS (
    SELECT file_name, (row_number() OVER (ORDER BY min(line_id)))::INT AS delivery_no
    FROM deed_export_lines
    GROUP BY file_name
),
states AS (SELECT 0 AS state UNION ALL SELECT delivery_no FROM deliveries),
latest AS (
    SELECT state, loaded.* EXCLUDE (line_id)
    FROM loaded
    JOIN deed_export_lines USING (line_id)
    JOIN deliveries USING (file_name)
    JOIN states ON delivery_no <= state
    QUALIFY line_id = max(line_id) OVER (PARTITION BY state, unique_id)
),
merged AS (
    SELECT * FROM (FROM states, property_sales) ANTI JOIN latest USING (state, unique_id)
    UNION ALL
    SELECT latest.*, land_use, acreage, year_built, bedrooms
    FROM latest
    LEFT JOIN property_sales USING (unique_id)
),
filled AS (
    SELECT * REPLACE (
        CASE WHEN property_address IS NULL AND parcel_id IS NOT NULL
             THEN min(property_address) OVER (PARTITION BY state, parcel_id)
             ELSE property_address END AS property_address)
    FROM merged
),
kept AS (
    SELECT *, (row_number() OVER same_sale)::INT AS row_num
    FROM filled
    WINDOW same_sale AS (
        PARTITION BY state, parcel_id, property_address, sale_price, sale_date, legal_reference
        ORDER BY unique_id)
    QUALIFY row_num = 1
),
cleaned AS (
    SELECT state, unique_id, parcel_id, sale_price, legal_reference,
           CASE upper(sold_as_vacant) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
           land_use, acreage, year_built, bedrooms, sale_date::DATE AS sale_date_converted,
           split_part(property_address, ',', 1) AS property_split_address,
           CASE WHEN contains(property_address, ',')
                THEN regexp_replace(property_address, '^[^,]*,', '') END AS property_split_city,
           CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-3], '') END AS owner_split_address,
           CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-2], '') END AS owner_split_city,
           CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-1], '') END AS owner_split_state,
           row_num
    FROM (SELECT *, regexp_split_to_array(owner_address, '[,.]') AS pieces FROM kept)
),
earlier AS (SELECT * REPLACE (state + 1 AS state) FROM cleaned),
changes AS (
    SELECT if(earlier.unique_id IS NULL, 'insert', 'update') AS change, fresh.*
    FROM (FROM cleaned EXCEPT FROM earlier) AS fresh
    LEFT JOIN earlier ON earlier.state = fresh.state AND earlier.unique_id = fresh.unique_id
    UNION ALL
    SELECT 'delete', * FROM earlier ANTI JOIN cleaned USING (state, unique_id)
)
SELECT delivery_no, file_name, changes.* EXCLUDE (state)
FROM changes
JOIN deliveries ON delivery_no = state
