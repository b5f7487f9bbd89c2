-- Each country's highest counters as percentages of its highest population.
WITH peaks AS (
    SELECT v.continent, location, trunc(max(population))::BIGINT AS population,
           max(TRY_CAST(regexp_extract(people_vaccinated, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS vaccinated,
           max(TRY_CAST(regexp_extract(people_fully_vaccinated, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS fully,
           max(TRY_CAST(regexp_extract(total_boosters, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS boosted
    FROM daily_vaccinations v
    JOIN daily_cases c USING (location, date)
    WHERE v.continent IS NOT NULL
    GROUP BY ALL
)
SELECT continent, location, population,
       coalesce(round(vaccinated / nullif(population, 0) * 100 * 100) / 100, 0) AS vaccinated_pct,
       coalesce(round(fully / nullif(population, 0) * 100 * 100) / 100, 0) AS fully_vaccinated_pct,
       coalesce(round(boosted / nullif(population, 0) * 100 * 100) / 100, 0) AS booster_pct
FROM peaks
ORDER BY continent, location
