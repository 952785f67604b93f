-- All-star ids and first names that none of the id's biographies agrees with.
SELECT filed.*,
       (SELECT count(DISTINCT lower(trim(first_name, ' '))) FROM corrected_allstars AS other
        WHERE other.player_id = filed.player_id) AS names_under_id,
       (SELECT canonical_id FROM player_id_composite_corrections
        WHERE source_id = filed.player_id AND source_first_name = filed.first_name) AS canonical_id
FROM (SELECT player_id, first_name, count(*) AS appearances,
             min(season_id) AS first_season, max(season_id) AS last_season
      FROM corrected_allstars WHERE first_name IS NOT NULL GROUP BY ALL) AS filed
WHERE player_id IN (SELECT bio_id FROM stage_bios)
  AND NOT EXISTS (
      SELECT 1 FROM stage_bios AS bio
      WHERE bio_id = filed.player_id
        AND lower(trim(filed.first_name, ' '))
            IN (lower(trim(bio.first_name, ' ')), lower(trim(preferred_name, ' '))))
