-- Pairs of successive usable seasons, by earlier win share and by whether the coach changed.
WITH usable AS (
    SELECT tmid, year, won, won + lost AS played, coach_id
    FROM (SELECT * FROM admitted_seasons QUALIFY count(*) OVER (PARTITION BY tmid, year) = 1)
    JOIN (SELECT team_id, season_year, min(coach_id) AS coach_id FROM stage_coach_info
          GROUP BY ALL HAVING count(DISTINCT coach_id) = 1) ON team_id = tmid AND season_year = year
    WHERE won >= 0 AND lost >= 0 AND won + lost > 0
)
SELECT 10 * earlier.won // earlier.played AS prior_band,
       earlier.coach_id <> later.coach_id AS coach_changed, count(*) AS pairs,
       count(*) FILTER (later.won * earlier.played > earlier.won * later.played) AS improved,
       avg(earlier.won / earlier.played) AS avg_share_before,
       avg(later.won / later.played) AS avg_share_after
FROM usable AS earlier
JOIN usable AS later ON later.tmid = earlier.tmid AND later.year = earlier.year + 1
GROUP BY 1, 2
