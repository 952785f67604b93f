-- The keys that repeat in the built marts, with the repeated source rows behind each.
WITH repeated AS (
    SELECT *, count(*) AS mart_rows
    FROM (SELECT 'mart_playoff_trends' AS mart, team_id AS key_id, playoff_year
          FROM mart_playoff_trends
          UNION ALL SELECT 'mart_player_accolades', player_id, NULL FROM mart_player_accolades
          UNION ALL SELECT 'mart_draft_performance', player_id, NULL FROM mart_draft_performance
          UNION ALL SELECT 'mart_coach_performance', coach_id, NULL FROM mart_coach_performance)
    GROUP BY ALL
    HAVING count(*) > 1
),
repeats AS (
    SELECT unnest(['mart_player_accolades', 'mart_draft_performance']) AS mart, bio_id AS key_id,
           NULL::BIGINT AS year, 1 AS place, count(*) AS times, 'biographies' AS what
    FROM stage_bios GROUP BY bio_id
    UNION ALL
    SELECT 'mart_coach_performance', bio_id, NULL, 1,
           count(DISTINCT coalesce(first_name || ' ' || last_name, bio_id)), 'names'
    FROM stage_bios GROUP BY bio_id
    UNION ALL
    SELECT 'mart_coach_performance', hof_id, NULL, 2, count(*), 'inductions'
    FROM stage_hall_of_fame WHERE category = 'Coach' GROUP BY hof_id
    UNION ALL
    SELECT 'mart_playoff_trends', tmid, year + 1, 1, count(*), 'season rows'
    FROM admitted_seasons WHERE playoff <> '' GROUP BY tmid, year
    UNION ALL
    SELECT 'mart_playoff_trends', team_id, season_year + 1, 2, count(*), 'opening coaches'
    FROM stage_coach_info WHERE stint = 1 GROUP BY team_id, season_year
)
SELECT mart, key_id, playoff_year, mart_rows,
       string_agg(times || ' ' || what, ', ' ORDER BY place) AS causes
FROM repeated JOIN repeats USING (mart, key_id)
WHERE times > 1 AND year IS NOT DISTINCT FROM playoff_year
GROUP BY ALL
