-- The shortest lag at which each country's deaths correlate best with its cases.
WITH days AS (
    SELECT location, date, max(new_cases) AS cases,
           max(TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS deaths
    FROM daily_cases
    WHERE continent IS NOT NULL
    GROUP BY ALL
),
lags AS (
    SELECT location, date_diff('day', early.date, late.date)::INT AS lag_days, count(*) AS n_pairs,
           corr(early.cases, late.deaths) AS correlation,
           sum(late.deaths) / nullif(sum(early.cases), 0) * 100 AS death_pct
    FROM days AS early JOIN days AS late USING (location)
    WHERE lag_days BETWEEN 0 AND 28 AND early.cases IS NOT NULL AND late.deaths IS NOT NULL
    GROUP BY location, lag_days
    HAVING n_pairs >= 28 AND min(early.cases) < max(early.cases) AND min(late.deaths) < max(late.deaths)
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY location) - 1e-9
)
SELECT * FROM lags QUALIFY lag_days = min(lag_days) OVER (PARTITION BY location)
