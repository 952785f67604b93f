-- Dated awards of identified coaches in the covered league.
SELECT year AS award_year, coachid AS coach_id, award, lgid AS league_id
FROM coach_awards
WHERE lgid = 'NBA' AND coachid IS NOT NULL AND year IS NOT NULL
