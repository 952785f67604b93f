-- Per season, how often the stored games and the venue splits differ from wins plus losses.
SELECT year AS season_year, count(*) AS team_rows, count(*) FILTER (games = 0) AS zero_games_rows,
       count(*) FILTER (excess IS NULL) AS incomplete_rows,
       count(excess) FILTER (games IS DISTINCT FROM won + lost) AS games_mismatch_rows,
       count(*) FILTER (excess <> 0) AS split_mismatch_rows,
       count(*) FILTER (excess + coalesce(neutwon, 0) + coalesce(neutloss, 0) <> 0)
           AS neutral_mismatch_rows
FROM (SELECT *, homewon + homelost + awaywon + awaylost - won - lost AS excess
      FROM admitted_seasons)
GROUP BY year
