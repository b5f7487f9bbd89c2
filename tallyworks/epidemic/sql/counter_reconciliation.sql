-- Days on which a cumulative total and its daily figure contradict each other.
WITH days AS (
    SELECT location, date, 'cases' AS measure, max(total_cases) AS total, max(new_cases) AS daily
    FROM daily_cases
    GROUP BY ALL
    UNION ALL
    SELECT location, date, 'deaths',
           max(TRY_CAST(regexp_extract(total_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)),
           max(TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT))
    FROM daily_cases
    GROUP BY ALL
)
SELECT today.location, today.date, today.measure, today.total - before.total AS implied,
       today.daily AS reported, implied - reported AS difference
FROM days today
JOIN days before ON before.location = today.location AND before.measure = today.measure
    AND before.date = today.date - INTERVAL 1 DAY
WHERE implied <> reported
