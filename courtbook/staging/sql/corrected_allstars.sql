-- Admitted raw all-star rows, each with its id after one pass over the correction lists.
SELECT game.*,
       coalesce((SELECT canonical_id FROM player_id_composite_corrections
                 WHERE source_id = game.player_id AND source_first_name = game.first_name),
                (SELECT new_id FROM allstar_id_corrections WHERE old_id = game.player_id),
                game.player_id) AS corrected_id
FROM all_star_data AS game
WHERE league_id = 'NBA' AND player_id IS NOT NULL AND season_id IS NOT NULL
