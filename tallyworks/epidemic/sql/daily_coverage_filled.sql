-- Full-vaccination coverage on every reported country-day, from the latest reading by then.
WITH days AS (
    SELECT location, date, max(population) AS population
    FROM daily_cases
    WHERE continent IS NOT NULL
    GROUP BY ALL
),
readings AS (
    SELECT location, date,
           max(TRY_CAST(regexp_extract(people_fully_vaccinated, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS reading
    FROM daily_vaccinations
    WHERE continent IS NOT NULL
    GROUP BY ALL
    HAVING reading IS NOT NULL
)
SELECT d.location, d.date, r.date AS reading_date, reading AS fully_vaccinated,
       CASE WHEN population > 0 THEN reading / population * 100 END AS coverage_pct
FROM days d
ASOF LEFT JOIN readings r ON r.location = d.location AND r.date <= d.date
