-- Nulls, blanks, distinct values and text lengths of every column of the raw sales.
WITH profile AS (
    SELECT 'unique_id', count(*), count(*) - count(unique_id), 0, count(DISTINCT unique_id), NULL
    FROM property_sales
    UNION ALL
    SELECT 'parcel_id', count(*), count(*) - count(parcel_id),
           count(*) FILTER (trim(parcel_id, ' ') = ''), count(DISTINCT parcel_id),
           max(length(parcel_id))::INT
    FROM property_sales
    UNION ALL
    SELECT 'property_address', count(*), count(*) - count(property_address),
           count(*) FILTER (trim(property_address, ' ') = ''), count(DISTINCT property_address),
           max(length(property_address))::INT
    FROM property_sales
    UNION ALL
    SELECT 'sale_date', count(*), count(*) - count(sale_date), 0, count(DISTINCT sale_date), NULL
    FROM property_sales
    UNION ALL
    SELECT 'sale_price', count(*), count(*) - count(sale_price), 0, count(DISTINCT sale_price), NULL
    FROM property_sales
    UNION ALL
    SELECT 'legal_reference', count(*), count(*) - count(legal_reference),
           count(*) FILTER (trim(legal_reference, ' ') = ''), count(DISTINCT legal_reference),
           max(length(legal_reference))::INT
    FROM property_sales
    UNION ALL
    SELECT 'sold_as_vacant', count(*), count(*) - count(sold_as_vacant),
           count(*) FILTER (trim(sold_as_vacant, ' ') = ''), count(DISTINCT sold_as_vacant),
           max(length(sold_as_vacant))::INT
    FROM property_sales
    UNION ALL
    SELECT 'owner_address', count(*), count(*) - count(owner_address),
           count(*) FILTER (trim(owner_address, ' ') = ''), count(DISTINCT owner_address),
           max(length(owner_address))::INT
    FROM property_sales
    UNION ALL
    SELECT 'tax_district', count(*), count(*) - count(tax_district),
           count(*) FILTER (trim(tax_district, ' ') = ''), count(DISTINCT tax_district),
           max(length(tax_district))::INT
    FROM property_sales
    UNION ALL
    SELECT 'land_use', count(*), count(*) - count(land_use),
           count(*) FILTER (trim(land_use, ' ') = ''), count(DISTINCT land_use),
           max(length(land_use))::INT
    FROM property_sales
    UNION ALL
    SELECT 'acreage', count(*), count(*) - count(acreage), 0, count(DISTINCT acreage), NULL
    FROM property_sales
    UNION ALL
    SELECT 'year_built', count(*), count(*) - count(year_built), 0, count(DISTINCT year_built), NULL
    FROM property_sales
    UNION ALL
    SELECT 'bedrooms', count(*), count(*) - count(bedrooms), 0, count(DISTINCT bedrooms), NULL
    FROM property_sales
)
SELECT * FROM profile AS named(column_name, n_rows, n_null, n_blank, n_distinct, max_length)
