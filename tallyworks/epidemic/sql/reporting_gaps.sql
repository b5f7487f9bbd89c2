-- Runs of days without a first-dose reading, between two days that have one.
WITH readings AS (
    SELECT location, date,
           max(TRY_CAST(regexp_extract(people_vaccinated, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS reading
    FROM daily_vaccinations
    WHERE continent IS NOT NULL
    GROUP BY ALL
    HAVING reading IS NOT NULL
)
SELECT location, date::DATE + 1 AS gap_start, next_day - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS n_days
FROM (SELECT *, lead(date::DATE) OVER (PARTITION BY location ORDER BY date) AS next_day FROM readings)
WHERE n_days > 0
