-- Per continent and day, the sum of its countries' latest death counts.
WITH reports AS (
    SELECT lower(location) AS country, continent, date,
           TRY_CAST(regexp_extract(total_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS deaths
    FROM daily_cases
    WHERE continent IS NOT NULL
),
readings AS (
    SELECT country, date, max(deaths) AS reading FROM reports WHERE deaths IS NOT NULL GROUP BY ALL
),
homes AS (
    SELECT country, first(continent ORDER BY date DESC, continent) AS continent,
           min(min(date)) OVER () AS first_day, max(max(date)) OVER () AS last_day
    FROM reports
    GROUP BY country
),
calendar AS (
    SELECT country, continent, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS date
    FROM homes
)
SELECT continent, calendar.date, coalesce(sum(reading), 0)::BIGINT AS total_deaths,
       count(reading) AS n_countries
FROM calendar
ASOF LEFT JOIN readings ON readings.country = calendar.country AND readings.date <= calendar.date
GROUP BY ALL
