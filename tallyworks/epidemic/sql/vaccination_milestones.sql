-- When each country first had 10, 50 and 70 percent of its people vaccinated.
WITH populations AS (
    SELECT location, max(population) AS population
    FROM daily_cases
    WHERE continent IS NOT NULL
    GROUP BY ALL
),
readings AS (
    SELECT location, date,
           max(TRY_CAST(regexp_extract(people_vaccinated, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS reading
    FROM daily_vaccinations
    WHERE continent IS NOT NULL
    GROUP BY ALL
    HAVING reading IS NOT NULL
)
SELECT location, threshold_pct,
       (min(date) FILTER (reading * 100 >= threshold_pct * population))::DATE AS reached_on,
       (reached_on - min(date)::DATE)::INT AS days_taken
FROM readings
JOIN (SELECT *, unnest([10, 50, 70]) AS threshold_pct FROM populations) USING (location)
WHERE population > 0
GROUP BY location, threshold_pct
