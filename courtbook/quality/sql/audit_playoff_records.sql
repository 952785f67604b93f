-- Team seasons in which the series, the team's playoff code and the coaches' games disagree.
WITH teams AS (
    SELECT year + 1 AS playoff_year, tmid AS team_id,
           max(coalesce(depth, 0)) FILTER (playoff <> '') AS team_round_order,
           count(*) AS team_rows
    FROM admitted_seasons LEFT JOIN round_depths ON round = playoff
    GROUP BY ALL
),
benches AS (
    SELECT season_year + 1 AS playoff_year, team_id, sum(playoff_wins)::BIGINT AS coach_wins,
           sum(playoff_losses)::BIGINT AS coach_losses
    FROM stage_coach_info
    GROUP BY ALL
)
SELECT playoff_year, team_id, deepest_round_order, team_round_order, total_series_wins,
       total_series_losses, coach_wins, coach_losses,
       CASE WHEN series_won IS NULL
            THEN if(team_round_order >= 0 OR coach_wins <> 0 OR coach_losses <> 0,
                    'no_series', NULL)
            WHEN team_rows IS NULL THEN 'no_team_row'
            WHEN team_round_order IS NULL THEN 'not_flagged'
            WHEN team_round_order <> deepest_round_order THEN 'round_differs'
            WHEN coach_wins IS NULL THEN 'no_coach_row'
            WHEN coach_wins IS DISTINCT FROM total_series_wins
              OR coach_losses IS DISTINCT FROM total_series_losses
            THEN 'games_differ' END AS finding
FROM playoff_runs
FULL JOIN teams USING (playoff_year, team_id)
FULL JOIN benches USING (playoff_year, team_id)
WHERE finding IS NOT NULL
