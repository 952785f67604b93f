-- Every combination of a run, a flagged row of its season and an opening coach of that season.
SELECT playoff_year,
       (SELECT nullif(count(DISTINCT tmid), 0) FROM admitted_seasons AS league
        WHERE league.year = playoff_year - 1) AS total_teams_that_year,
       run.team_id, deepest_round_order, max_round_order_that_year, deepest_round_normalized,
       name AS team_name, confid AS conference_id, divid AS division_id, coach_id,
       won AS regular_season_wins, lost AS regular_season_losses, won + lost AS games_played,
       round(1000 * won / nullif(won + lost, 0)) / 1000 AS regular_season_win_pct,
       o_pts AS team_points, o_asts AS team_assists, o_stl AS team_steals, o_blk AS team_blocks,
       o_reb AS team_total_rebounds, d_pts AS opponent_points, attendance,
       series_won, total_series_wins, total_series_losses, reached_finals, won_championship,
       decade AS playoff_decade,
       coalesce(confid, MAP {'ED': 'EC', 'WD': 'WC', 'CD': 'WC'}[divid],
                if(run.team_id = 'LAL' AND playoff_year = 1983, 'WC', 'Unknown'))
           AS conference_normalized,
       o_pts - d_pts AS season_point_differential
FROM playoff_runs AS run
JOIN year_decades ON year_decades.year = playoff_year
LEFT JOIN admitted_seasons AS season
       ON tmid = run.team_id AND season.year = playoff_year - 1 AND playoff <> ''
LEFT JOIN stage_coach_info AS bench
       ON bench.team_id = run.team_id AND season_year = playoff_year - 1 AND stint = 1
