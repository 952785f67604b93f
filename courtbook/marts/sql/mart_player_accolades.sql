-- Each biography with its own awards, all-star games, draft entry and earliest induction.
SELECT bio_id AS player_id, bio.first_name, last_name, "position", birth_country, college,
       draft_year, draft_overall_pick, team_id AS drafting_team_id, drafted_from,
       prizes.*, games.*, hall.*
FROM stage_bios AS bio
LEFT JOIN stage_drafts AS pick ON pick.player_id = bio_id,
LATERAL (SELECT count(*) AS total_awards,
                count(*) FILTER (award = 'Most Valuable Player') AS mvp_awards,
                count(*) FILTER (award = 'Finals MVP') AS finals_mvp_awards,
                count(*) FILTER (contains(award, 'All-NBA')) AS all_nba_selections,
                count(*) FILTER (contains(award, 'Defensive')) AS defensive_awards,
                count(*) FILTER (award = 'Rookie of the Year') AS rookie_of_year,
                count(*) FILTER (contains(award, 'All-Rookie')) AS all_rookie_selections,
                count(*) FILTER (award = 'Sixth Man of the Year') AS sixth_man_awards,
                min(award_year) AS first_award_year, max(award_year) AS last_award_year
         FROM stage_player_awards AS won WHERE won.player_id = bio_id) AS prizes,
LATERAL (SELECT count(*) AS all_star_appearances,
                coalesce(sum(points), 0)::BIGINT AS total_all_star_points,
                min(season_id) AS first_all_star_year, max(season_id) AS last_all_star_year
         FROM corrected_allstars WHERE corrected_id = bio_id) AS games,
LATERAL (SELECT count(*) > 0 AS inducted_to_hof, min(induction_year) AS induction_year,
                min(category) AS hof_category
         FROM stage_hall_of_fame WHERE hof_id = bio_id AND category = 'Player') AS hall
WHERE total_awards + all_star_appearances > 0 OR draft_year IS NOT NULL
