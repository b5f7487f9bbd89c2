-- Deaths so far as a percentage of cases so far, for the default countries.
WITH chosen AS (
    SELECT location, date, total_cases,
           TRY_CAST(regexp_extract(total_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS total_deaths
    FROM daily_cases
    WHERE lower(location) IN ('ukraine', 'poland', 'estonia', 'latvia', 'lithuania', 'united states', 'united kingdom')
)
SELECT *, round(total_deaths / nullif(total_cases, 0) * 100 * 100) / 100 AS death_pct
FROM chosen
ORDER BY location, date
