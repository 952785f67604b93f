-- Dated awards of identified players in the covered league.
SELECT playerid AS player_id, award, year AS award_year, lgid AS league_id, pos AS "position"
FROM player_awards
WHERE lgid = 'NBA' AND playerid IS NOT NULL AND year IS NOT NULL
