-- Conference and round codes outside the accepted lists.
SELECT column_name, bad_value, count(*) AS row_count,
       min(year) AS first_season, max(year) AS last_season
FROM (SELECT 'conference_id' AS column_name, confid AS bad_value, year FROM admitted_seasons
      WHERE confid NOT IN ('E', 'W')
      UNION ALL
      SELECT 'playoff_round', round, year FROM admitted_series
      WHERE round NOT IN ('CFR', 'CSF', 'CF', 'F', 'SF', 'QF', 'DF', 'DSF', 'DT'))
GROUP BY ALL
