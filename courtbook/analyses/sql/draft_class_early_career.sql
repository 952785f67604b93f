-- Draft classes by the points of their first five seasons.
SELECT draft_year, count(*) AS players, count(*) FILTER (early_score > 0) AS honoured_players,
       sum(early_score)::BIGINT AS total_early_score, avg(early_score) AS avg_early_score,
       (draft_year + 4 <= (SELECT max(season_year) FROM accolade_points)) IS TRUE AS complete
FROM (SELECT draft_year,
             (SELECT coalesce(sum(points), 0) FROM accolade_points AS earned
              WHERE earned.player_id = pick.player_id
                AND season_year BETWEEN draft_year AND draft_year + 4) AS early_score
      FROM stage_drafts AS pick WHERE player_id IS NOT NULL)
GROUP BY draft_year
