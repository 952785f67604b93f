-- Source keys that occur at least twice, with how many of their rows differ.
SELECT 'bios' AS source_table, bioid AS key_id, NULL::BIGINT AS season_year,
       count(*) AS row_count, count(DISTINCT entry) AS distinct_rows
FROM bios AS entry WHERE bioid IS NOT NULL AND lastname IS NOT NULL
GROUP BY bioid HAVING count(*) > 1
UNION ALL
SELECT 'hall_of_fame', hofid, NULL, count(*), count(DISTINCT entry)
FROM hall_of_fame AS entry WHERE hofid IS NOT NULL AND category = 'Coach'
GROUP BY hofid HAVING count(*) > 1
UNION ALL
SELECT 'team_results', tmid, year, count(*), count(DISTINCT entry)
FROM admitted_seasons AS entry
GROUP BY tmid, year HAVING count(*) > 1
UNION ALL
SELECT 'coaches', tmid, year, count(*), count(DISTINCT entry)
FROM coaches AS entry
WHERE lgid = 'NBA' AND stint = 1 AND coachid IS NOT NULL AND tmid IS NOT NULL AND year IS NOT NULL
GROUP BY tmid, year HAVING count(*) > 1
