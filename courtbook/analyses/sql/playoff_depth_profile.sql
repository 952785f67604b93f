-- Regular-season strength by decade and depth, each run weighing as one.
SELECT playoff_decade, deepest_round_normalized, count(*) AS runs,
       count(*) FILTER (won_championship) AS champions,
       count(*) - count(win_pct) AS runs_without_record,
       avg(win_pct) AS avg_win_pct, avg(differential) AS avg_point_differential
FROM (SELECT playoff_year, team_id, playoff_decade, deepest_round_normalized, won_championship,
             avg(regular_season_win_pct) AS win_pct, avg(season_point_differential) AS differential
      FROM mart_playoff_trends GROUP BY ALL)
GROUP BY ALL
