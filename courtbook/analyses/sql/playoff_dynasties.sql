-- Runs of two or more titles, each at most three years after the one before.
WITH steps AS (
    SELECT team_id, playoff_year, playoff_year - lag(playoff_year) OVER by_year AS step,
           playoff_year - row_number() OVER by_year AS streak
    FROM playoff_runs WHERE won_championship
    WINDOW by_year AS (PARTITION BY team_id ORDER BY playoff_year)
),
eras AS (
    SELECT team_id, min(playoff_year) AS first_title_year, max(playoff_year) AS last_title_year,
           count(*) AS titles, max(streak_length) AS longest_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY team_id, streak) AS streak_length,
                 count(*) FILTER (step > 3) OVER (PARTITION BY team_id ORDER BY playoff_year) AS era
          FROM steps)
    GROUP BY team_id, era
)
SELECT *,
       (SELECT count(*) FROM playoff_runs AS run
        WHERE run.team_id = eras.team_id AND reached_finals
          AND playoff_year BETWEEN first_title_year AND last_title_year) AS finals
FROM eras
WHERE titles > 1
