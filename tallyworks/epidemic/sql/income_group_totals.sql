-- Cases, deaths and fatality of each income band.
WITH totals AS (
    SELECT location, sum(new_cases) AS total_cases,
           sum(TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT))::BIGINT AS total_deaths
    FROM daily_cases
    WHERE continent IS NULL AND location ILIKE '%income'
    GROUP BY location
)
SELECT *, round(total_deaths / nullif(total_cases, 0) * 100 * 100) / 100 AS death_pct FROM totals
