-- The three countries with the highest incidence per continent and month.
WITH days AS (
    SELECT continent, location, date, max(new_cases) AS new_cases, max(population) AS population
    FROM daily_cases
    WHERE continent IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT continent, location, date_trunc('month', date)::DATE AS month_start,
           sum(new_cases) AS cases, sum(new_cases) / max(population) * 100000 AS per_100k
    FROM days
    GROUP BY ALL
    HAVING cases IS NOT NULL AND max(population) > 0
)
SELECT continent, month_start, (row_number() OVER worst_first)::INT AS place, location, cases, per_100k
FROM months
WINDOW worst_first AS (PARTITION BY continent, month_start ORDER BY per_100k DESC, location)
QUALIFY place <= 3
