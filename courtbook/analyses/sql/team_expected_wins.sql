-- Wins predicted from points scored and allowed, with an exponent fitted per decade.
WITH seasons AS (
    SELECT year AS season_year, tmid AS team_id, decade, won + lost AS games, won AS wins,
           o_pts / d_pts AS points_ratio, count(*) OVER (PARTITION BY year, tmid) AS source_rows
    FROM admitted_seasons JOIN year_decades USING (year)
    WHERE won >= 0 AND lost >= 0 AND won + lost > 0 AND o_pts > 0 AND d_pts > 0
    QUALIFY row_number() OVER (
        PARTITION BY year, tmid ORDER BY won + lost DESC, won DESC, o_pts DESC, d_pts DESC
    ) = 1
),
fits AS (
    SELECT decade,
           sum(ln(points_ratio) * ln(wins / (games - wins))) / nullif(sum(ln(points_ratio) ** 2), 0)
               AS exponent
    FROM seasons
    WHERE wins > 0 AND wins < games
    GROUP BY decade
)
SELECT season_year, team_id, games, wins, exponent,
       games * points_ratio ** exponent / (points_ratio ** exponent + 1) AS expected_wins,
       wins - expected_wins AS wins_above_expected, source_rows
FROM seasons LEFT JOIN fits USING (decade)
