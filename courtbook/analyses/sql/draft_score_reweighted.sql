-- Scores and class ranks when the general 3 points go only to awards without their own weight.
SELECT player_id, draft_year, draft_pick_score,
       greatest(total_awards - mvp_awards - finals_mvp_awards - all_nba_selections
                    - all_rookie_selections - sixth_man_awards, 0) AS other_awards,
       draft_pick_score + 3 * (other_awards - total_awards) AS new_score,
       rank() OVER (PARTITION BY draft_year ORDER BY draft_pick_score DESC) AS class_rank,
       rank() OVER (PARTITION BY draft_year ORDER BY new_score DESC) AS new_class_rank
FROM drafted_players
