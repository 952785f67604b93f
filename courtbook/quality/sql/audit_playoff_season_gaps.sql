-- Playoff teams without exactly one flagged season row and one opening coach.
SELECT playoff_year, team_id, season.*, bench.*,
       CASE WHEN flagged_rows > 1 THEN 'repeated' WHEN flagged_rows = 1 THEN 'ok'
            WHEN season_rows > 0 THEN 'not_flagged' ELSE 'missing' END AS season_status
FROM playoff_runs AS run,
LATERAL (SELECT count(*) AS season_rows, count(*) FILTER (playoff <> '') AS flagged_rows
         FROM admitted_seasons WHERE tmid = run.team_id AND year = playoff_year - 1) AS season,
LATERAL (SELECT count(coachid) AS opening_coach_rows FROM coaches
         WHERE lgid = 'NBA' AND stint = 1
           AND tmid = run.team_id AND year = playoff_year - 1) AS bench
WHERE season_status <> 'ok' OR opening_coach_rows <> 1
