-- Career value by college or country of origin.
SELECT coalesce(nullif(lower(trim(drafted_from, ' ')), ''), 'unknown') AS origin,
       count(*) AS players, count(*) FILTER (inducted_to_hof) AS hall_of_famers,
       sum(draft_pick_score)::BIGINT AS total_score, avg(draft_pick_score) AS avg_score,
       total_score / nullif(sum(total_score) OVER (), 0) AS score_share,
       first(player_id ORDER BY draft_pick_score DESC, player_id) AS best_player_id
FROM drafted_players
GROUP BY 1
