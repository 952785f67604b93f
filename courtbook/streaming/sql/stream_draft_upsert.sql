-- Each player's standing entry once all draft records have arrived.
SELECT player_id, draft_year, draft_round, draft_pick, draft_overall_pick, team_id, first_name,
       drafted_from,
       (SELECT count(*) FROM drafts
        WHERE playerid = player_id AND lgid = 'NBA' AND draftyear IS NOT NULL AND tmid IS NOT NULL)
           AS entries_seen
FROM stage_drafts
WHERE player_id IS NOT NULL
