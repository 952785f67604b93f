-- The hundred highest scores outside the Hall of Fame.
SELECT row_number() OVER (ORDER BY accolade_score DESC, player_id) AS place,
       player_id, player_name, accolade_score,
       (SELECT count(*) FROM distinct_players AS other
        WHERE other.inducted_to_hof
          AND other.accolade_score < snub.accolade_score) AS inductees_below,
       greatest(last_award_year, last_all_star_year) AS last_accolade_year
FROM distinct_players AS snub
WHERE NOT inducted_to_hof AND accolade_score > 0
QUALIFY place <= 100
