-- Team codes and player ids without a parent row.
SELECT model, orphan_key, count(*) AS row_count,
       min(season_year) AS first_season, max(season_year) AS last_season
FROM (SELECT 'stage_coach_info' AS model, team_id AS orphan_key, season_year FROM stage_coach_info
      WHERE team_id NOT IN (SELECT tmid FROM admitted_seasons)
      UNION ALL
      SELECT 'stage_player_awards', player_id, award_year FROM stage_player_awards
      WHERE player_id NOT IN (SELECT bio_id FROM stage_bios)
      UNION ALL
      SELECT 'stage_allstars', player_id, season_year FROM stage_allstars
      WHERE player_id NOT IN (SELECT bio_id FROM stage_bios))
GROUP BY ALL
