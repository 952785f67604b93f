-- Ids that all-star rows leave or enter through a correction.
SELECT id AS player_id, filed.n AS appearances_before, staged.n AS appearances_after,
       filed.moved AS rows_lost, staged.moved AS rows_gained,
       5 * (staged.n - filed.n) AS score_change, id IN (SELECT bio_id FROM stage_bios) AS has_bio
FROM (SELECT DISTINCT unnest([player_id, corrected_id]) AS id
      FROM corrected_allstars WHERE player_id <> corrected_id),
LATERAL (SELECT count(*) AS n, count(*) FILTER (corrected_id <> player_id) AS moved
         FROM corrected_allstars WHERE player_id = id) AS filed,
LATERAL (SELECT count(*) AS n, count(*) FILTER (corrected_id <> player_id) AS moved
         FROM corrected_allstars WHERE corrected_id = id) AS staged
