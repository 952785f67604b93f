-- Moves between quarters of the standings from one season to the next.
WITH placed AS (
    SELECT year, tmid,
           1 + 4 * (rank() OVER (PARTITION BY year ORDER BY share DESC) - 1)
               // count(*) OVER (PARTITION BY year) AS tier
    FROM win_shares
    WHERE share IS NOT NULL
)
SELECT decade AS season_decade, earlier.tier AS from_tier, later.tier AS to_tier, count(*) AS teams,
       count(*) / sum(count(*)) OVER (PARTITION BY decade, earlier.tier) AS share_of_tier
FROM placed AS earlier
JOIN placed AS later ON later.tmid = earlier.tmid AND later.year = earlier.year + 1
JOIN year_decades ON year_decades.year = earlier.year
GROUP BY 1, 2, 3
