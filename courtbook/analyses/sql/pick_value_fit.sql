-- The best fit that never rises: at each pick, the least over all earlier starts of the greatest
-- mean over all later ends.
WITH points AS (
    SELECT draft_decade, draft_overall_pick AS pick, count(*) AS players,
           sum(draft_pick_score) AS total
    FROM drafted_players WHERE draft_overall_pick >= 1 GROUP BY ALL
),
stretches AS (
    SELECT draft_decade, opening.pick AS opens, closing.pick,
           sum(closing.total) OVER so_far / sum(closing.players) OVER so_far AS mean
    FROM points AS opening JOIN points AS closing USING (draft_decade)
    WHERE closing.pick >= opening.pick
    WINDOW so_far AS (PARTITION BY draft_decade, opening.pick ORDER BY closing.pick)
)
SELECT draft_decade, pick AS draft_overall_pick, players, total / players AS avg_score,
       min(greatest_mean) AS fitted_score
FROM points
JOIN (SELECT *, max(mean) OVER (PARTITION BY draft_decade, opens ORDER BY pick DESC)
                    AS greatest_mean
      FROM stretches) USING (draft_decade, pick)
GROUP BY ALL
