-- An exponential curve through each country's positive daily cases in each month.
WITH days AS (
    SELECT location, date, max(new_cases) AS cases
    FROM daily_cases
    WHERE continent IS NOT NULL
    GROUP BY ALL
)
SELECT location, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS n_days,
       exp(regr_slope(ln(cases), day(date))) AS daily_factor,
       exp(regr_intercept(ln(cases), day(date)) + regr_slope(ln(cases), day(date))) AS start_level
FROM days
WHERE cases > 0
GROUP BY ALL
HAVING n_days >= 7
