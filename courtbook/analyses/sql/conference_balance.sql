-- Playoff success by year and conference, each team once per conference.
SELECT playoff_year, conference_normalized, count(*) AS playoff_teams,
       sum(series_won)::BIGINT AS series_won, count(*) FILTER (reached_finals) AS finalists,
       count(*) FILTER (won_championship) AS champions, avg(deepest_round_normalized) AS avg_depth,
       champions / nullif(sum(champions) OVER (PARTITION BY playoff_year), 0) AS title_share
FROM (SELECT DISTINCT ON (playoff_year, conference_normalized, team_id) * FROM mart_playoff_trends)
GROUP BY playoff_year, conference_normalized
