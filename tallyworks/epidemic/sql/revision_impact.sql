-- How many days, cases and deaths the revisions change in each location.
WITH winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY revised_at DESC, revision_id DESC) = 1
),
entries AS (
    SELECT location, date, new_cases, new_deaths, if(retracted, 0, 1) AS weight FROM winners
    UNION ALL
    SELECT location, date, new_cases, new_deaths, -1 FROM daily_cases SEMI JOIN winners USING (location, date)
),
days AS (
    SELECT location, date, bool_or(weight < 0) AS before, bool_or(weight > 0) AS after,
           sum(weight * new_cases) AS cases,
           sum(weight * TRY_CAST(regexp_extract(new_deaths, '^ *([+-]?[0-9]{1,15}) *$', 1) AS BIGINT)) AS deaths
    FROM entries
    GROUP BY ALL
)
SELECT location, count(*) FILTER (before AND after) AS n_corrected,
       count(*) FILTER (after AND NOT before) AS n_added,
       count(*) FILTER (before AND NOT after) AS n_retracted,
       coalesce(sum(cases), 0) AS cases_change, coalesce(sum(deaths), 0)::BIGINT AS deaths_change
FROM days
GROUP BY location
