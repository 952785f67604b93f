-- League size, playoff share and the spread of win shares by season.
SELECT year AS season_year, count(*) AS total_teams,
       count(*) FILTER (made_playoffs) AS playoff_teams,
       playoff_teams / total_teams AS playoff_share, count(share) AS rated_teams,
       stddev_pop(share) AS share_stddev,
       quantile_cont(share, 0.1) AS share_p10, quantile_cont(share, 0.9) AS share_p90
FROM win_shares
GROUP BY year
