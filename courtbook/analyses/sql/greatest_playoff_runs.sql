-- Champions ranked by playoff games lost, over all years and within their own.
SELECT playoff_year, team_id, series_won, total_series_wins, total_series_losses,
       if(total_series_losses IS NULL, NULL,
          rank() OVER (ORDER BY total_series_losses NULLS LAST)) AS run_rank,
       if(total_series_losses IS NULL, NULL,
          rank() OVER (PARTITION BY playoff_year ORDER BY total_series_losses NULLS LAST))
           AS year_rank
FROM playoff_runs
WHERE won_championship
