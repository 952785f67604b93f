-- Each decade's titles.
-- A team's share summed over its titles is its squared share times their number.
SELECT decade AS playoff_decade, count(*) AS titles, count(DISTINCT team_id) AS champions,
       count(*) FILTER (is_repeat) AS repeat_titles,
       first(team_id ORDER BY team_titles DESC, team_id) AS top_team_id,
       max(team_titles) AS top_team_titles, avg(team_titles) / count(*) AS concentration
FROM (SELECT decade, team_id, count(*) OVER (PARTITION BY decade, team_id) AS team_titles,
             lag(year) OVER (PARTITION BY team_id ORDER BY year) = year - 1 AS is_repeat
      FROM playoff_runs JOIN year_decades ON year = playoff_year
      WHERE won_championship)
GROUP BY decade
