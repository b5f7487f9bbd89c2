-- Reports, cases, deaths and fatality per continent and week.
SELECT continent, date::DATE - (isodow(date) - 1)::INT AS week_start, count(*) AS n_reports,
       sum(new_cases) AS cases,
       sum(TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT))::BIGINT AS deaths,
       deaths / nullif(cases, 0) * 100 AS death_pct
FROM daily_cases
WHERE continent IS NOT NULL
GROUP BY continent, week_start
