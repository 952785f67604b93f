-- Series under the calendar year in which they were played.
SELECT year + 1 AS playoff_year, round AS playoff_round,
       tmidwinner AS winner_team_id, lgidwinner AS winner_league_id,
       tmidloser AS loser_team_id, lgidloser AS loser_league_id,
       w AS series_wins, l AS series_losses
FROM admitted_series
