-- Draft classes ranked by total and by average score.
SELECT draft_year, draft_decade, count(*) AS players, sum(draft_pick_score)::BIGINT AS total_score,
       total_score / players AS avg_score,
       list_sum(max(draft_pick_score, 3)) / nullif(total_score, 0) AS top_three_share,
       rank() OVER (ORDER BY total_score DESC) AS rank_by_total,
       rank() OVER (ORDER BY avg_score DESC) AS rank_by_average, notable_players_in_class
FROM drafted_players
GROUP BY draft_year, draft_decade, notable_players_in_class
