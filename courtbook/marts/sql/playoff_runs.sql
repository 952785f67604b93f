-- Each team's series of a year, from both sides, against the deepest round of that year.
SELECT year + 1 AS playoff_year, if(is_winner, tmidwinner, tmidloser) AS team_id,
       count(*) FILTER (is_winner) AS series_won,
       sum(if(is_winner, w, l))::BIGINT AS total_series_wins,
       sum(if(is_winner, l, w))::BIGINT AS total_series_losses,
       max(depth) AS deepest_round_order, max(year_depth) AS max_round_order_that_year,
       7 + max(depth - year_depth) AS deepest_round_normalized,
       bool_or(round = 'F') IS TRUE AS reached_finals,
       bool_or(round = 'F' AND is_winner) IS TRUE AS won_championship
FROM (SELECT *, max(depth) OVER (PARTITION BY year) AS year_depth,
             unnest([true, false]) AS is_winner
      FROM series_depths)
GROUP BY 1, 2
