-- Cases so far as a percentage of the population, on every row.
SELECT location, date, population, total_cases,
       round(total_cases / nullif(population, 0) * 100 * 100) / 100 AS cases_pct
FROM daily_cases
ORDER BY location, date
