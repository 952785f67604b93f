-- Series by decade and round, and how many the team with the lower win share won.
SELECT decade AS playoff_decade, depth AS round_order, count(*) AS series,
       count(*) FILTER (l = 0) AS sweeps,
       count(*) FILTER (winner.share <> loser.share) AS comparable,
       count(*) FILTER (winner.share < loser.share) AS upsets,
       upsets / nullif(comparable, 0) AS upset_rate
FROM series_depths AS played
JOIN year_decades ON year_decades.year = played.year + 1
LEFT JOIN win_shares AS winner ON winner.tmid = tmidwinner AND winner.year = played.year
LEFT JOIN win_shares AS loser ON loser.tmid = tmidloser AND loser.year = played.year
GROUP BY decade, depth
