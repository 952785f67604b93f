-- Every award and all-star selection with the points that it earns.
SELECT player_id, award_year AS season_year, true AS is_award,
       3 + if(award = 'Most Valuable Player', 20, 0) + if(award = 'Finals MVP', 15, 0)
           + if(award = 'Sixth Man of the Year', 3, 0) + if(contains(award, 'All-NBA'), 10, 0)
           + if(contains(award, 'All-Rookie'), 3, 0) AS points
FROM stage_player_awards
UNION ALL
SELECT player_id, season_year, false, 5 FROM stage_allstars
