-- The highest cumulative death count on any row of each continent.
SELECT continent,
       max(TRY_CAST(regexp_extract(total_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS peak_deaths
FROM daily_cases
WHERE continent IS NOT NULL
GROUP BY continent
ORDER BY peak_deaths DESC NULLS LAST
