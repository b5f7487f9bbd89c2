-- The case table after each day's latest revision.
WITH winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT * FROM daily_cases ANTI JOIN winners USING (location, date)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, revised_at, retracted) FROM winners WHERE NOT retracted
