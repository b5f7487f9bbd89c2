-- Each country's cases over the seven calendar days to each date.
WITH days AS (
    SELECT location, date, max(new_cases) AS cases, max(population) AS population
    FROM daily_cases
    WHERE continent IS NOT NULL
    GROUP BY ALL
)
SELECT today.location, today.date, sum(past.cases) AS cases_7d,
       count(past.cases)::INT AS days_reported,
       CASE WHEN today.population > 0 THEN sum(past.cases) / today.population * 100000 END AS per_100k
FROM days today
JOIN days past ON past.location = today.location
    AND past.date BETWEEN today.date - INTERVAL 6 DAY AND today.date
GROUP BY today.location, today.date, today.population
