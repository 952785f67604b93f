-- The players of the player mart, one row each, under the smallest of their names.
SELECT * EXCLUDE (first_name, last_name, "position", birth_country, college),
       min(first_name || ' ' || last_name) AS player_name
FROM accolade_scores
GROUP BY ALL
