-- The ten best coaches of each starting decade, with the parts of their scores.
SELECT decade AS start_decade,
       row_number() OVER (PARTITION BY decade ORDER BY coach_score DESC, coach_id) AS place,
       coach_id, coach_name, coach_score, career_win_pct,
       20 * coach_of_year_awards AS award_points, 5 * playoff_appearances AS playoff_points,
       10 * finals_appearances AS finals_points, 50 * inducted_to_hof::BIGINT AS hall_points,
       coach_score - award_points - playoff_points - finals_points - hall_points AS bonus_points,
       rank() OVER (ORDER BY coach_score DESC) AS overall_rank
FROM distinct_coaches JOIN year_decades ON year = first_season
QUALIFY place <= 10
