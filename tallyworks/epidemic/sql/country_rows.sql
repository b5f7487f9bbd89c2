-- The daily case rows of countries.
SELECT * FROM daily_cases WHERE continent IS NOT NULL ORDER BY location, date
