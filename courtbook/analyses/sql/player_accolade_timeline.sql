-- Each player's points by season, their running total and the earliest peak.
SELECT player_id, season_year, count(*) FILTER (is_award) AS awards,
       count(*) FILTER (NOT is_award) AS all_star_appearances, sum(points)::BIGINT AS season_score,
       (sum(season_score) OVER (PARTITION BY player_id ORDER BY season_year))::BIGINT
           AS career_score,
       season_year = first(season_year)
           OVER (PARTITION BY player_id ORDER BY season_score DESC, season_year) AS is_peak
FROM accolade_points
GROUP BY player_id, season_year
