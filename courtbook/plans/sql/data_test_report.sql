-- The declared data tests, one statement each.
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stage_coach_info' AS model, 'coach_id' AS column_name, 'not_null' AS test_name,
           count(*) - count(coach_id) AS failures FROM stage_coach_info
    UNION ALL SELECT 'stage_coach_info', 'team_id', 'not_null',
           count(*) - count(team_id) FROM stage_coach_info
    UNION ALL SELECT 'stage_coach_info', 'season_year', 'not_null',
           count(*) - count(season_year) FROM stage_coach_info
    UNION ALL SELECT 'stage_regular_season', 'team_id', 'not_null',
           count(*) - count(tmid) FROM admitted_seasons
    UNION ALL SELECT 'stage_regular_season', 'season_year', 'not_null',
           count(*) - count(year) FROM admitted_seasons
    UNION ALL SELECT 'stage_playoffs', 'winner_team_id', 'not_null',
           count(*) - count(winner_team_id) FROM stage_playoffs
    UNION ALL SELECT 'stage_playoffs', 'loser_team_id', 'not_null',
           count(*) - count(loser_team_id) FROM stage_playoffs
    UNION ALL SELECT 'stage_bios', 'bio_id', 'not_null', count(*) - count(bio_id) FROM stage_bios
    UNION ALL SELECT 'stage_player_awards', 'player_id', 'not_null',
           count(*) - count(player_id) FROM stage_player_awards
    UNION ALL SELECT 'stage_allstars', 'player_id', 'not_null',
           count(*) - count(player_id) FROM stage_allstars
    UNION ALL SELECT 'stage_drafts', 'draft_overall_pick', 'not_null',
           count(*) - count(draft_overall_pick) FROM stage_drafts
    UNION ALL SELECT 'stage_drafts', 'team_id', 'not_null',
           count(*) - count(team_id) FROM stage_drafts
    UNION ALL SELECT 'stage_hall_of_fame', 'hof_id', 'not_null',
           count(*) - count(hof_id) FROM stage_hall_of_fame
    UNION ALL SELECT 'mart_coach_performance', 'coach_id', 'not_null',
           count(*) - count(coach_id) FROM mart_coach_performance
    UNION ALL SELECT 'mart_player_accolades', 'player_id', 'not_null',
           count(*) - count(player_id) FROM mart_player_accolades
    UNION ALL SELECT 'mart_draft_performance', 'player_id', 'not_null',
           count(*) - count(player_id) FROM mart_draft_performance
    UNION ALL SELECT 'mart_draft_performance', 'draft_overall_pick', 'not_null',
           count(*) - count(draft_overall_pick) FROM mart_draft_performance
    UNION ALL SELECT 'mart_playoff_trends', 'team_id', 'not_null',
           count(*) - count(team_id) FROM mart_playoff_trends
    UNION ALL SELECT 'mart_playoff_trends', 'playoff_year', 'not_null',
           count(*) - count(playoff_year) FROM mart_playoff_trends
    UNION ALL SELECT 'stage_bios', 'bio_id', 'unique', count(*)
           FROM (SELECT 1 FROM stage_bios GROUP BY bio_id HAVING count(bio_id) > 1)
    UNION ALL SELECT 'mart_coach_performance', 'coach_id', 'unique', count(*)
           FROM (SELECT 1 FROM mart_coach_performance GROUP BY coach_id HAVING count(*) > 1)
    UNION ALL SELECT 'mart_draft_performance', 'player_id', 'unique', count(*)
           FROM (SELECT 1 FROM mart_draft_performance GROUP BY player_id HAVING count(*) > 1)
    UNION ALL SELECT 'stage_regular_season', 'conference_id', 'accepted_values', count(*)
           FROM check_accepted_values WHERE column_name = 'conference_id'
    UNION ALL SELECT 'stage_playoffs', 'playoff_round', 'accepted_values', count(*)
           FROM check_accepted_values WHERE column_name = 'playoff_round'
    UNION ALL SELECT 'stage_hall_of_fame', 'category', 'accepted_values', count(DISTINCT category)
           FROM stage_hall_of_fame WHERE category NOT IN ('Player', 'Coach')
    UNION ALL SELECT model, column_name, 'relationships', coalesce(sum(row_count), 0)::BIGINT
           FROM (VALUES ('stage_coach_info', 'team_id'), ('stage_player_awards', 'player_id'),
                        ('stage_allstars', 'player_id')) AS children(model, column_name)
           LEFT JOIN check_relationships USING (model)
           GROUP BY ALL
)
