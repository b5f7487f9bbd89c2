-- Each country-day's greatest first-dose reading and its change.
WITH readings AS (
    SELECT location, date,
           max(TRY_CAST(regexp_extract(people_vaccinated, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS reading
    FROM daily_vaccinations
    WHERE continent IS NOT NULL
    GROUP BY ALL
    HAVING reading IS NOT NULL
)
SELECT location, date, reading::DECIMAL(18, 0) AS people_vaccinated,
       (reading - lag(reading, 1, 0) OVER by_date)::DECIMAL(18, 0) AS new_vacc
FROM readings
WINDOW by_date AS (PARTITION BY location ORDER BY date)
