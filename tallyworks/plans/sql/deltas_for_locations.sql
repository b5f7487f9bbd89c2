-- The readings and changes of all three counters, for the default countries.
WITH readings AS (
    SELECT counter, continent, location, date,
           TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS reading
    FROM daily_vaccinations
    UNPIVOT (text FOR counter IN (people_vaccinated, people_fully_vaccinated, total_boosters))
    WHERE continent IS NOT NULL AND reading IS NOT NULL
)
SELECT counter, continent, location, date, reading::DECIMAL(18, 0) AS reading,
       (reading - lag(reading, 1, 0) OVER in_order)::DECIMAL(18, 0) AS delta
FROM readings
WHERE lower(location) IN ('china', 'united states', 'ukraine', 'poland')
WINDOW in_order AS (PARTITION BY counter, location ORDER BY date, reading, continent)
ORDER BY counter, location, date
