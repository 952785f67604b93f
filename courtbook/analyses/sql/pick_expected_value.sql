-- Expected career value by overall pick from 1 to 60, picks who never played included.
SELECT draft_overall_pick, count(*) AS picks, count(*) - count(player_id) AS never_played,
       count(player_id) / count(*) AS played_share, sum(draft_pick_score)::BIGINT AS total_score,
       avg(draft_pick_score) AS expected_score
FROM all_picks
WHERE draft_overall_pick BETWEEN 1 AND 60
GROUP BY ALL
