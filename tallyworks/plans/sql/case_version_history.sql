-- Every version of each case report, with the time in which it was valid.
WITH counted AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY location, date, revised_at ORDER BY revision_id DESC) = 1
)
SELECT * EXCLUDE (revised_at, retracted), revised_at AS valid_from,
       (SELECT min(later.revised_at) FROM counted AS later
        WHERE later.location = version.location AND later.date = version.date
          AND (version.revised_at IS NULL OR later.revised_at > version.revised_at)) AS valid_to
FROM (FROM daily_cases UNION ALL BY NAME FROM counted WHERE NOT retracted) AS version
