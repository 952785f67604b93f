-- What each accolade adds to the career score, and whom it makes the best player of a class.
WITH parts AS (
    SELECT player_id, draft_year, draft_pick_score, unnest([
        {accolade: 'inducted_to_hof', earned: 50 * inducted_to_hof::INT},
        {accolade: 'mvp_awards', earned: 20 * mvp_awards},
        {accolade: 'finals_mvp_awards', earned: 15 * finals_mvp_awards},
        {accolade: 'all_nba_selections', earned: 10 * all_nba_selections},
        {accolade: 'all_star_appearances', earned: 5 * all_star_appearances},
        {accolade: 'all_rookie_selections', earned: 3 * all_rookie_selections},
        {accolade: 'sixth_man_awards', earned: 3 * sixth_man_awards},
        {accolade: 'total_awards', earned: 3 * total_awards}
    ], recursive := true)
    FROM drafted_players
),
placed AS (
    SELECT *, row_number() OVER (class ORDER BY draft_pick_score DESC, player_id) AS place,
           row_number() OVER (class ORDER BY draft_pick_score - earned DESC, player_id) AS new_place
    FROM parts
    WINDOW class AS (PARTITION BY accolade, draft_year)
)
SELECT accolade, count(*) FILTER (earned > 0) AS players_scoring, sum(earned)::BIGINT AS points,
       points / nullif(sum(draft_pick_score), 0) AS share_of_points,
       count(*) FILTER (place = 1 AND new_place > 1) AS class_leaders_changed
FROM placed
GROUP BY accolade
