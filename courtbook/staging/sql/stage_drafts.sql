-- The entry that stands for each player id, null being one id.
SELECT DISTINCT ON (playerid)
       draftyear AS draft_year, draftround AS draft_round, draftselection AS draft_pick,
       draftoverall AS draft_overall_pick, tmid AS team_id, firstname AS first_name,
       playerid AS player_id, draftfrom AS drafted_from, lgid AS league_id
FROM drafts
WHERE lgid = 'NBA' AND draftyear IS NOT NULL AND tmid IS NOT NULL
ORDER BY playerid, draftround IS NOT DISTINCT FROM 99, draftyear DESC, tmid,
         draftoverall NULLS FIRST, draftround NULLS FIRST, draftselection NULLS FIRST,
         firstname NULLS FIRST, draftfrom NULLS FIRST
