-- For each ordered pair of columns, how nearly the first determines the second.
WITH cells AS (
    FROM (
        SELECT unique_id AS id, COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (if(sale_price = 0, 0, sale_price) AS sale_price,
                                if(acreage = 0, 0, acreage) AS acreage) FROM property_sales))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
),
counted AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value AS given, b.value AS implied, count(*) AS n
    FROM cells a JOIN cells b USING (id)
    WHERE a.value IS NOT NULL
    GROUP BY ALL
),
grouped AS (
    SELECT determinant, dependent, given, count(implied) AS kinds,
           sum(n) FILTER (implied IS NOT NULL) AS known, max(n) FILTER (implied IS NOT NULL) AS usual,
           sum(n) FILTER (implied IS NULL) AS missing
    FROM counted
    GROUP BY ALL
),
names AS (SELECT column_name AS name FROM (DESCRIBE property_sales))
SELECT determinant, dependent, coalesce(sum(known), 0)::BIGINT AS n_rows,
       count(*) FILTER (kinds > 0) AS n_groups, count(*) FILTER (kinds > 1) AS n_conflicting,
       coalesce(sum(known - usual), 0)::BIGINT AS n_violations,
       coalesce(sum(missing) FILTER (kinds = 1), 0)::BIGINT AS n_fillable
FROM (SELECT a.name AS determinant, b.name AS dependent FROM names a, names b WHERE a.name <> b.name)
LEFT JOIN grouped USING (determinant, dependent)
GROUP BY ALL
