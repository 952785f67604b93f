-- Raw team seasons that staging admits.
SELECT * FROM team_results WHERE lgid = 'NBA' AND tmid IS NOT NULL AND year IS NOT NULL
