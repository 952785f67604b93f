-- Coaches grouped by the highest standing that they reached as players.
SELECT CASE WHEN player.inducted_to_hof THEN 'hall_of_fame'
            WHEN all_star_appearances > 0 THEN 'all_star'
            WHEN player_id IS NOT NULL THEN 'other_player' ELSE 'no_record' END AS playing_career,
       count(*) AS coach_count, count(*) FILTER (coach.inducted_to_hof) AS inducted_coaches,
       avg(coach_score) AS avg_coach_score, avg(seasons_coached) AS avg_seasons,
       avg(career_win_pct) AS avg_win_pct
FROM distinct_coaches AS coach
LEFT JOIN distinct_players AS player ON player_id = coach_id
GROUP BY 1
