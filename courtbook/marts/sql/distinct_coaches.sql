-- One row of the coach mart per coach: the highest score, then the smallest name.
SELECT DISTINCT ON (coach_id) *
FROM mart_coach_performance
ORDER BY coach_id, coach_score DESC, coach_name
