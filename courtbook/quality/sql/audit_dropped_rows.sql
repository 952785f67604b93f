-- Every source row under the first outcome that applies to it.
SELECT source_table,
       CASE WHEN league IS DISTINCT FROM 'NBA' THEN 'other_league'
            WHEN required IS NULL THEN 'missing_key'
            ELSE coalesce(other_reason, 'kept') END AS outcome,
       count(*) AS row_count
FROM (
    SELECT 'bios' AS source_table, 'NBA' AS league, bioid || lastname AS required,
           NULL AS other_reason FROM bios
    UNION ALL SELECT 'coaches', lgid, coachid || tmid || year, NULL FROM coaches
    UNION ALL SELECT 'coach_awards', lgid, coachid || year, NULL FROM coach_awards
    UNION ALL SELECT 'player_awards', lgid, playerid || year, NULL FROM player_awards
    UNION ALL SELECT 'all_star_data', league_id, player_id || season_id, NULL FROM all_star_data
    UNION ALL SELECT 'team_results', lgid, tmid || year, NULL FROM team_results
    UNION ALL
    SELECT 'playoff_results', lgidwinner, tmidwinner || tmidloser || year, NULL FROM playoff_results
    UNION ALL
    SELECT 'hall_of_fame', 'NBA', hofid, if(category IN ('Player', 'Coach'), NULL, 'other_category')
    FROM hall_of_fame
    UNION ALL
    SELECT 'drafts', lgid, tmid || draftyear,
           if(row_number() OVER (PARTITION BY playerid, lgid, tmid || draftyear IS NULL) > 1,
              'superseded', NULL)
    FROM drafts
)
GROUP BY ALL
