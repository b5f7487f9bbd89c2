-- Every export line with its status and, if it is valid, its typed fields.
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
)
SELECT line_id,
       CASE WHEN starts_with(line_text, 'unique_id,') THEN 'header'
            WHEN unique_id IS NOT NULL THEN 'loaded'
            ELSE 'rejected' END AS status,
       loaded.* EXCLUDE (line_id)
FROM deed_export_lines
LEFT JOIN loaded USING (line_id)
