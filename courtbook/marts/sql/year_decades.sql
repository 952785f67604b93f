-- The era label of every year that a draft, playoff or season falls in.
SELECT year,
       if(year < 1960, '1940s-1950s', least(year // 10 * 10, 2010) || 's') AS decade
FROM (SELECT draftyear AS year FROM drafts
      UNION SELECT year + 1 FROM playoff_results
      UNION SELECT year FROM coaches
      UNION SELECT unnest([year, year + 1]) FROM team_results)
