-- Each team's picks, the value that they brought and its three best.
SELECT team_id, count(*) AS picks, count(*) - count(player_id) AS never_played,
       count(DISTINCT draft_year) AS draft_years, sum(draft_pick_score)::BIGINT AS total_score,
       avg(draft_pick_score) AS score_per_pick,
       coalesce(list(player_id ORDER BY draft_pick_score DESC, player_id)
                    FILTER (player_id IS NOT NULL), [])[:3] AS best_player_ids
FROM all_picks
GROUP BY team_id
