-- Every model of the warehouse with its size and its number of failed tests.
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS "materialized", row_count,
       (SELECT count(*) FROM data_test_report AS test
        WHERE test.model = sized.model AND NOT passed) AS failed_tests
FROM (
    SELECT 'allstar_id_corrections' AS model, 'lookup' AS layer, count(*) AS row_count
    FROM allstar_id_corrections
    UNION ALL SELECT 'player_id_composite_corrections', 'lookup', count(*)
    FROM player_id_composite_corrections
    UNION ALL SELECT 'stage_bios', 'staging', count(*) FROM stage_bios
    UNION ALL SELECT 'stage_coach_info', 'staging', count(*) FROM stage_coach_info
    UNION ALL SELECT 'stage_coach_awards', 'staging', count(*) FROM stage_coach_awards
    UNION ALL SELECT 'stage_drafts', 'staging', count(*) FROM stage_drafts
    UNION ALL SELECT 'stage_hall_of_fame', 'staging', count(*) FROM stage_hall_of_fame
    UNION ALL SELECT 'stage_player_awards', 'staging', count(*) FROM stage_player_awards
    UNION ALL SELECT 'stage_allstars', 'staging', count(*) FROM stage_allstars
    UNION ALL SELECT 'stage_playoffs', 'staging', count(*) FROM stage_playoffs
    UNION ALL SELECT 'stage_regular_season', 'staging', count(*) FROM admitted_seasons
    UNION ALL SELECT 'mart_coach_performance', 'mart', count(*) FROM mart_coach_performance
    UNION ALL SELECT 'mart_player_accolades', 'mart', count(*) FROM mart_player_accolades
    UNION ALL SELECT 'mart_draft_performance', 'mart', count(*) FROM mart_draft_performance
    UNION ALL SELECT 'mart_playoff_trends', 'mart', count(*) FROM mart_playoff_trends
) AS sized
