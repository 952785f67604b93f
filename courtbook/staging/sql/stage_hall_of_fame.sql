-- Inductions of identified players and coaches.
SELECT year AS induction_year, hofid AS hof_id, name AS full_name, category
FROM hall_of_fame
WHERE hofid IS NOT NULL AND category IN ('Player', 'Coach')
