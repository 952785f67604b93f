-- Each drafted player once, and every entry of a pick who never played.
SELECT player_id, team_id, draft_year, draft_overall_pick, draft_pick_score FROM drafted_players
UNION ALL
SELECT NULL, tmid, draftyear, draftoverall, 0 FROM drafts
WHERE lgid = 'NBA' AND draftyear IS NOT NULL AND tmid IS NOT NULL AND playerid IS NULL
