-- Career value by overall pick from 1 to 60.
SELECT draft_overall_pick, count(*) AS players, sum(draft_pick_score)::BIGINT AS total_score,
       avg(draft_pick_score) AS avg_score, quantile_cont(draft_pick_score, 0.5) AS median_score,
       count(*) FILTER (all_star_appearances > 0) AS all_stars,
       count(*) FILTER (inducted_to_hof) AS hall_of_famers, notable_players_at_pick
FROM drafted_players
WHERE draft_overall_pick BETWEEN 1 AND 60
GROUP BY ALL
