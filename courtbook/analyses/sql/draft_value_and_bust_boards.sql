-- Per decade, the ten players furthest above and the ten furthest below their pick's mean score.
SELECT draft_decade, if(surplus > 0, 'value', 'bust') AS board,
       row_number() OVER (PARTITION BY draft_decade, surplus > 0
                          ORDER BY abs(surplus) DESC, player_id) AS place,
       player_id, player_name, draft_year, draft_overall_pick, draft_pick_score,
       expected_score, surplus
FROM (SELECT *,
             (round(1000 * sum(draft_pick_score) OVER pick / count(*) OVER pick)::BIGINT
                 * 0.001)::DECIMAL(18, 3) AS expected_score,
             (draft_pick_score - expected_score)::DECIMAL(18, 3) AS surplus
      FROM drafted_players
      WHERE draft_overall_pick BETWEEN 1 AND 60
      WINDOW pick AS (PARTITION BY draft_overall_pick))
WHERE surplus <> 0
QUALIFY place <= 10
