-- Every combination of a pick, a biography and an accolades row, within its class and pick number.
WITH combined AS (
    SELECT pick.player_id, bio.first_name, bio.last_name, bio."position", bio.birth_country,
           bio.college, pick.draft_year, decade AS draft_decade, pick.draft_overall_pick,
           draft_round, team_id, pick.drafted_from,
           coalesce(total_awards, 0) AS total_awards, coalesce(mvp_awards, 0) AS mvp_awards,
           coalesce(finals_mvp_awards, 0) AS finals_mvp_awards,
           coalesce(all_nba_selections, 0) AS all_nba_selections,
           coalesce(all_star_appearances, 0) AS all_star_appearances,
           coalesce(all_rookie_selections, 0) AS all_rookie_selections,
           coalesce(sixth_man_awards, 0) AS sixth_man_awards,
           career.inducted_to_hof IS TRUE AS inducted_to_hof,
           coalesce(accolade_score, 0) + if(career.inducted_to_hof, 50, 0) AS draft_pick_score
    FROM stage_drafts AS pick
    JOIN year_decades ON year = pick.draft_year
    LEFT JOIN stage_bios AS bio ON bio_id = pick.player_id
    LEFT JOIN accolade_scores AS career ON career.player_id = pick.player_id
    WHERE pick.player_id IS NOT NULL
),
notable AS (
    SELECT draft_year AS of_year, draft_overall_pick AS of_pick,
           array_to_string(list(name ORDER BY draft_pick_score DESC, player_id, name)[:3], ', ')
               AS names
    FROM (SELECT *, first_name || ' ' || last_name AS name FROM combined)
    WHERE name IS NOT NULL
    GROUP BY GROUPING SETS (draft_year, draft_overall_pick)
)
SELECT *, avg(draft_pick_score) OVER class AS avg_class_score,
       (sum(draft_pick_score) OVER class)::BIGINT AS total_class_score,
       count(*) OVER class AS class_size,
       count(*) OVER (PARTITION BY draft_overall_pick) AS players_at_pick,
       (SELECT names FROM notable WHERE of_pick = draft_overall_pick) AS notable_players_at_pick,
       (SELECT names FROM notable WHERE of_year = draft_year) AS notable_players_in_class
FROM combined
WINDOW class AS (PARTITION BY draft_year)
