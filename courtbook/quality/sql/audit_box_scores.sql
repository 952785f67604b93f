-- How many box scores of each kind and season can be held to a rule, and how many break it.
WITH boxes(box_score, season_year, pts, fgm, fga, ftm, fta, tpm, tpa, oreb, dreb, reb) AS (
    SELECT 'all_star', season_id, points, fg_made, fg_attempted, ft_made, ft_attempted,
           three_made, three_attempted, o_rebounds, d_rebounds, rebounds
    FROM corrected_allstars
    UNION ALL
    SELECT 'team', year, o_pts, o_fgm, o_fga, o_ftm, o_fta, o_3pm, o_3pa, o_oreb, o_dreb, o_reb
    FROM admitted_seasons
    UNION ALL
    SELECT 'opponent', year, d_pts, d_fgm, d_fga, d_ftm, d_fta, d_3pm, d_3pa, d_oreb, d_dreb, d_reb
    FROM admitted_seasons
),
verdicts AS (
    SELECT box_score, season_year, pts = 2 * fgm + coalesce(tpm, 0) + ftm AS points_add_up,
           if(oreb + dreb <> 0, reb = oreb + dreb, NULL) AS rebounds_add_up,
           fgm <= fga AS field_goals_within_attempts, ftm <= fta AS free_throws_within_attempts,
           tpm <= tpa AS three_pointers_within_attempts
    FROM boxes
)
SELECT box_score, season_year, rule, count(*) AS checked_rows,
       count(*) FILTER (NOT holds) AS failing_rows
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (box_score, season_year)) INTO NAME rule VALUE holds)
GROUP BY ALL
