-- All-star careers. Adding 0 times the other figure keeps only games in which both are known.
SELECT corrected_id AS player_id, count(*) AS appearances,
       count(*) FILTER (minutes > 0) AS games_played, sum(minutes)::BIGINT AS minutes,
       sum(points)::BIGINT AS points, sum(rebounds)::BIGINT AS total_rebounds,
       sum(assists)::BIGINT AS assists,
       round(1000 * sum(fg_made + 0 * fg_attempted)
                 / nullif(sum(fg_attempted + 0 * fg_made), 0)) / 1000 AS field_goal_pct,
       round(1000 * sum(ft_made + 0 * ft_attempted)
                 / nullif(sum(ft_attempted + 0 * ft_made), 0)) / 1000 AS free_throw_pct,
       round(1000 * sum(three_made + 0 * three_attempted)
                 / nullif(sum(three_attempted + 0 * three_made), 0)) / 1000 AS three_point_pct,
       max(game.points) AS best_points,
       first(season_id ORDER BY game.points DESC, season_id) FILTER (game.points IS NOT NULL)
           AS best_season
FROM corrected_allstars AS game
GROUP BY corrected_id
