-- Each team's season, with its win share over the rows that have a valid record.
SELECT year, tmid, bool_or(playoff <> '') AS made_playoffs,
       sum(won) FILTER (won >= 0 AND lost >= 0)
           / nullif(sum(won + lost) FILTER (won >= 0 AND lost >= 0), 0) AS share
FROM admitted_seasons
GROUP BY year, tmid
