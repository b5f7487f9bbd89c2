-- Locations by the highest share of their people ever infected.
SELECT location, population, max(total_cases) AS peak_cases,
       max(round(total_cases / nullif(population, 0) * 100 * 100) / 100) AS peak_cases_pct
FROM daily_cases
GROUP BY location, population
ORDER BY peak_cases_pct DESC NULLS LAST
