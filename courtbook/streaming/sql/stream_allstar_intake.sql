-- Rows by route and season once all all-star records have arrived.
SELECT if(corrected_id IN (SELECT bio_id FROM stage_bios), 'accepted', 'orphan') AS route,
       season_id AS season_year, count(*) AS row_count,
       count(*) FILTER (corrected_id <> player_id) AS corrected_rows
FROM corrected_allstars
GROUP BY 1, 2
UNION ALL
SELECT 'rejected', season_id, count(*), 0
FROM all_star_data
WHERE league_id IS DISTINCT FROM 'NBA' OR player_id IS NULL OR season_id IS NULL
GROUP BY season_id
