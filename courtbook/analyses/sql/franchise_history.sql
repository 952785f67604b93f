-- Each franchise over all of its team codes.
SELECT franchid AS franchise_id,
       first(name ORDER BY year DESC, name) FILTER (name IS NOT NULL) AS latest_name,
       count(DISTINCT tmid) AS team_codes, count(DISTINCT year) AS seasons,
       min(year) AS first_season, max(year) AS last_season,
       sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses,
       count(DISTINCT year) FILTER (playoff <> '') AS playoff_seasons,
       count(DISTINCT (tmid, year)) FILTER (won_championship) AS titles
FROM admitted_seasons
LEFT JOIN playoff_runs ON team_id = tmid AND playoff_year = year + 1
WHERE franchid IS NOT NULL
GROUP BY franchid
