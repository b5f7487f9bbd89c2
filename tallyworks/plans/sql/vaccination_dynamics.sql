-- The changes of the three counters side by side, on every country-day.
WITH readings AS (
    SELECT counter, continent, location, date,
           TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS reading
    FROM daily_vaccinations
    UNPIVOT (text FOR counter IN (people_vaccinated, people_fully_vaccinated, total_boosters))
    WHERE continent IS NOT NULL AND reading IS NOT NULL
),
deltas AS (
    SELECT counter, location, date,
           (max(reading) - lag(max(reading), 1, 0) OVER by_date)::DECIMAL(18, 0) AS delta
    FROM readings
    GROUP BY counter, location, date
    WINDOW by_date AS (PARTITION BY counter, location ORDER BY date)
)
SELECT continent, location, date,
       max(delta) FILTER (counter = 'people_vaccinated') AS new_vacc,
       max(delta) FILTER (counter = 'people_fully_vaccinated') AS new_full_vacc,
       max(delta) FILTER (counter = 'total_boosters') AS new_boost_vacc
FROM daily_vaccinations
LEFT JOIN deltas USING (location, date)
WHERE continent IS NOT NULL
GROUP BY ALL
