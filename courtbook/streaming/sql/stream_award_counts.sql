-- Each player's counters once all awards have arrived.
SELECT player_id, count(*) AS total_awards,
       count(*) FILTER (award = 'Most Valuable Player') AS mvp_awards,
       count(*) FILTER (award = 'Finals MVP') AS finals_mvp_awards,
       count(*) FILTER (contains(award, 'All-NBA')) AS all_nba_selections,
       count(*) FILTER (contains(award, 'Defensive')) AS defensive_awards,
       count(*) FILTER (award = 'Rookie of the Year') AS rookie_of_year,
       count(*) FILTER (contains(award, 'All-Rookie')) AS all_rookie_selections,
       count(*) FILTER (award = 'Sixth Man of the Year') AS sixth_man_awards,
       min(award_year) AS first_award_year, max(award_year) AS last_award_year
FROM stage_player_awards
GROUP BY player_id
