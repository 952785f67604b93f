-- Team seasons on which the coaches' and the team's accounts disagree.
SELECT team_id, season_year,
       count(*) FILTER (is_coach) AS coach_rows, count(*) FILTER (NOT is_coach) AS team_rows,
       sum(season_wins)::BIGINT AS coach_wins, sum(season_losses)::BIGINT AS coach_losses,
       sum(won)::BIGINT AS team_wins, sum(lost)::BIGINT AS team_losses,
       CASE WHEN team_rows = 0 THEN 'no_team_row'
            WHEN coach_rows = 0 THEN 'no_coach_row'
            WHEN team_rows > 1 THEN 'repeated_team_row'
            WHEN coach_wins IS DISTINCT FROM team_wins OR coach_losses IS DISTINCT FROM team_losses
            THEN 'record_differs' END AS finding
FROM (SELECT team_id, season_year, season_wins, season_losses, true AS is_coach
      FROM stage_coach_info
      UNION ALL BY NAME
      SELECT tmid AS team_id, year AS season_year, won, lost, false AS is_coach
      FROM admitted_seasons)
GROUP BY team_id, season_year
HAVING finding IS NOT NULL
