-- The number of rows in each of the fifteen epidemic reports.
WITH readings AS (
    SELECT counter, continent, location, date,
           TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT) AS reading
    FROM daily_vaccinations
    UNPIVOT (text FOR counter IN (people_vaccinated, people_fully_vaccinated, total_boosters))
    WHERE continent IS NOT NULL AND reading IS NOT NULL
),
paired AS (
    SELECT v.continent, location, max(population) AS population
    FROM daily_vaccinations v
    JOIN daily_cases USING (location, date)
    WHERE v.continent IS NOT NULL
    GROUP BY ALL
)
SELECT 'country_rows' AS report, count(continent) AS n_rows FROM daily_cases
UNION ALL SELECT 'case_fatality_daily', count(*) FROM daily_cases
    WHERE lower(location) IN ('ukraine', 'poland', 'estonia', 'latvia', 'lithuania', 'united states', 'united kingdom')
UNION ALL SELECT 'infection_rate_daily', count(*) FROM daily_cases
UNION ALL SELECT 'peak_infection_by_location', count(DISTINCT (location, population)) FROM daily_cases
UNION ALL SELECT 'peak_deaths_by_country', count(DISTINCT location) FROM daily_cases
    WHERE continent IS NOT NULL
UNION ALL SELECT 'peak_deaths_by_continent', count(DISTINCT continent) FROM daily_cases
UNION ALL SELECT 'world_totals', 1
UNION ALL SELECT 'income_group_totals', count(DISTINCT location) FROM daily_cases
    WHERE continent IS NULL AND location ILIKE '%income'
UNION ALL SELECT 'vaccination_coverage', count(*) FROM paired
UNION ALL SELECT 'vaccination_coverage_snapshot', count(population) FROM paired
UNION ALL SELECT 'first_dose_deltas', count(*) FROM readings WHERE counter = 'people_vaccinated'
UNION ALL SELECT 'full_vaccination_deltas', count(*) FROM readings
    WHERE counter = 'people_fully_vaccinated'
UNION ALL SELECT 'booster_deltas', count(*) FROM readings WHERE counter = 'total_boosters'
UNION ALL SELECT 'deltas_for_locations', count(*) FROM readings
    WHERE lower(location) IN ('china', 'united states', 'ukraine', 'poland')
UNION ALL SELECT 'vaccination_dynamics', count(DISTINCT (continent, location, date))
    FROM daily_vaccinations WHERE continent IS NOT NULL
