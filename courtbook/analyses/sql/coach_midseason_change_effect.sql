-- Records under the opening coaches and under those who took over.
SELECT team_id, season_year, count(DISTINCT coach_id) AS coach_count,
       (sum(season_wins) FILTER (stint = 1))::BIGINT AS wins_before,
       (sum(season_wins + season_losses) FILTER (stint = 1))::BIGINT AS games_before,
       (sum(season_wins) FILTER (stint > 1))::BIGINT AS wins_after,
       (sum(season_wins + season_losses) FILTER (stint > 1))::BIGINT AS games_after,
       round(1000 * wins_before / nullif(games_before, 0)) / 1000 AS win_pct_before,
       round(1000 * wins_after / nullif(games_after, 0)) / 1000 AS win_pct_after,
       win_pct_after > win_pct_before AS improved
FROM stage_coach_info
WHERE season_wins + season_losses IS NOT NULL AND stint >= 1
GROUP BY team_id, season_year
HAVING min(stint) = 1 AND max(stint) > 1
