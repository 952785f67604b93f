-- The distribution of each accolade among inducted and other all-stars.
SELECT metric, inducted_to_hof, count(*) AS players, avg(amount) AS mean_value,
       quantile_cont(amount, 0.5) AS median_value, max(amount) AS max_value,
       count(*) FILTER (amount > 0) / count(*) AS share_with_any
FROM (SELECT * FROM distinct_players WHERE all_star_appearances > 0)
UNPIVOT (amount FOR metric IN (total_awards, mvp_awards, finals_mvp_awards, all_nba_selections,
                               defensive_awards, rookie_of_year, all_rookie_selections,
                               sixth_man_awards, all_star_appearances, total_all_star_points))
GROUP BY ALL
