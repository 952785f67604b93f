SELECT year AS season_year, tmid AS team_id, franchid AS franchise_id, lgid AS league_id,
       name AS team_name, confid AS conference_id, divid AS division_id, rank AS league_rank,
       confrank AS conference_rank, coalesce(playoff, '') != '' AS made_playoffs,
       playoff AS playoff_round, won AS wins, lost AS losses, won + lost AS games_played,
       homewon AS home_wins, homelost AS home_losses, awaywon AS away_wins, awaylost AS away_losses,
       neutwon AS neutral_wins, neutloss AS neutral_losses,
       confwon AS conference_wins, confloss AS conference_losses,
       divwon AS division_wins, divloss AS division_losses,
       o_fgm AS team_field_goals_made, o_fga AS team_field_goals_attempted,
       o_ftm AS team_free_throws_made, o_fta AS team_free_throws_attempted,
       o_3pm AS team_three_pointers_made, o_3pa AS team_three_pointers_attempted,
       o_oreb AS team_offensive_rebounds, o_dreb AS team_defensive_rebounds,
       o_reb AS team_total_rebounds, o_asts AS team_assists, o_pf AS team_personal_fouls,
       o_stl AS team_steals, o_blk AS team_blocks, o_to AS team_turnovers, o_pts AS team_points,
       d_fgm AS opponent_field_goals_made, d_fga AS opponent_field_goals_attempted,
       d_ftm AS opponent_free_throws_made, d_fta AS opponent_free_throws_attempted,
       d_3pm AS opponent_three_pointers_made, d_3pa AS opponent_three_pointers_attempted,
       d_oreb AS opponent_offensive_rebounds, d_dreb AS opponent_defensive_rebounds,
       d_reb AS opponent_total_rebounds, d_asts AS opponent_assists,
       d_pf AS opponent_personal_fouls, d_stl AS opponent_steals, d_blk AS opponent_blocks,
       d_to AS opponent_turnovers, d_pts AS opponent_points,
       pace, arena, attendance, min AS total_minutes
FROM team_results
WHERE lgid = 'NBA' AND tmid IS NOT NULL AND year IS NOT NULL
