-- Players with several draft entries, by the kind of repeat.
SELECT playerid AS player_id, count(*) AS entries, count(DISTINCT draftyear) AS distinct_years,
       count(DISTINCT tmid) AS distinct_teams,
       count(*) FILTER (draftround = 99) AS dispersal_entries,
       min(draftyear) AS first_year, max(draftyear) AS last_year,
       CASE WHEN count(DISTINCT draftyear) FILTER (draftround IS DISTINCT FROM 99) > 1
            THEN 'redraft' WHEN dispersal_entries > 0 THEN 'dispersal' ELSE 'same_year' END AS kind
FROM drafts
WHERE lgid = 'NBA' AND draftyear IS NOT NULL AND tmid IS NOT NULL AND playerid IS NOT NULL
GROUP BY playerid
HAVING count(*) > 1
