-- The share of each decade's coaching spells that outlast a number of seasons.
WITH spells AS (
    SELECT decade, seasons AS length, last_season < max(last_season) OVER () AS is_over
    FROM coach_tenure_spells JOIN year_decades ON year = first_season
),
steps AS (
    SELECT decade AS start_decade, seasons, count(*) FILTER (length >= seasons) AS spells_at_risk,
           count(*) FILTER (length = seasons AND is_over) AS spells_ended
    FROM (SELECT DISTINCT decade, length AS seasons FROM spells) JOIN spells USING (decade)
    GROUP BY ALL
)
SELECT *, product(1 - spells_ended / spells_at_risk)
              OVER (PARTITION BY start_decade ORDER BY seasons) AS survival
FROM steps
