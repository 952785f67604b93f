-- People with at least two inductions as player or coach.
SELECT hof_id, count(*) FILTER (category = 'Player') AS player_rows,
       count(*) FILTER (category = 'Coach') AS coach_rows,
       count(DISTINCT category) = 2 AS both_roles,
       min(induction_year) AS first_year, max(induction_year) AS last_year
FROM stage_hall_of_fame
GROUP BY hof_id
HAVING count(*) > 1
