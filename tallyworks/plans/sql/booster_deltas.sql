-- Every reading of total_boosters with its change since the one before.
WITH readings AS (
    SELECT *, TRY_CAST(regexp_extract(total_boosters, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS reading
    FROM daily_vaccinations
)
SELECT continent, location, date, reading::DECIMAL(18, 0) AS total_boosters,
       (reading - lag(reading, 1, 0) OVER in_order)::DECIMAL(18, 0) AS new_boost_vacc
FROM readings
WHERE continent IS NOT NULL AND reading IS NOT NULL
WINDOW in_order AS (PARTITION BY location ORDER BY date, reading, continent)
