-- Years from each inductee's last activity to their first induction.
SELECT *, induction_year - last_active_year AS wait_years,
       avg(wait_years) OVER (PARTITION BY category) AS category_avg_wait
FROM (SELECT hof_id, category, min(induction_year) AS induction_year,
             if(category = 'Player',
                (SELECT max(season_year) FROM accolade_points WHERE player_id = hof_id),
                (SELECT max(season_year) FROM stage_coach_info WHERE coach_id = hof_id))
                 AS last_active_year
      FROM stage_hall_of_fame GROUP BY hof_id, category)
