-- The distinct case reports, typed, with their number of copies and their status.
WITH typed AS (
    SELECT *, count(*) AS n_copies,
           TRY_CAST(regexp_extract(total_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS total,
           TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS daily
    FROM daily_cases
    GROUP BY ALL
)
SELECT location_code, continent, location, date, population, total_cases, new_cases,
       total AS total_deaths, daily AS new_deaths, n_copies,
       CASE WHEN total IS NULL AND regexp_matches(typed.total_deaths, '[^ ]') THEN 'bad_counter'
            WHEN daily IS NULL AND regexp_matches(typed.new_deaths, '[^ ]') THEN 'bad_counter'
            WHEN population <= 0 THEN 'bad_population'
            WHEN count(*) OVER (PARTITION BY location, date) > 1 THEN 'conflict'
            ELSE 'ok' END AS status
FROM typed
