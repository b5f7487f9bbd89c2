-- Case fatality of country-days by full-vaccination coverage, in bands of 10%.
WITH days AS (
    SELECT location, date, max(population) AS population, max(new_cases) AS cases,
           max(TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS deaths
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
SELECT least(100, greatest(0, floor(100 * coalesce(reading, 0) / population / 10) * 10))::INT AS band,
       count(*) AS n_days, sum(d.cases) AS cases, sum(d.deaths)::BIGINT AS deaths,
       sum(d.deaths) / nullif(sum(d.cases), 0) * 100 AS death_pct
FROM days d
ASOF LEFT JOIN readings r ON r.location = d.location AND r.date <= d.date
WHERE population > 0 AND d.cases IS NOT NULL AND d.deaths IS NOT NULL
GROUP BY band
