-- Rows of the player mart with their career score, leaving out the bonus for induction.
SELECT *,
       20 * mvp_awards + 15 * finals_mvp_awards + 10 * all_nba_selections + 5 * all_star_appearances
           + 3 * (all_rookie_selections + sixth_man_awards + total_awards) AS accolade_score
FROM mart_player_accolades
