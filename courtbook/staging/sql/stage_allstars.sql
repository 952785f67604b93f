-- All-star selections under their corrected ids.
SELECT corrected_id AS player_id, first_name, last_name, season_id AS season_year, conference,
       league_id, minutes, points, o_rebounds AS offensive_rebounds,
       d_rebounds AS defensive_rebounds, rebounds AS total_rebounds, assists, steals, blocks,
       turnovers, personal_fouls,
       fg_made AS field_goals_made, fg_attempted AS field_goals_attempted,
       ft_made AS free_throws_made, ft_attempted AS free_throws_attempted,
       three_made AS three_pointers_made, three_attempted AS three_pointers_attempted
FROM corrected_allstars
