-- Induction rates by number of all-star appearances, with and without an MVP award.
SELECT *, inducted / players AS induction_rate,
       (SELECT avg(inducted_to_hof::INTEGER) FROM distinct_players AS other
        WHERE (other.mvp_awards > 0) = has_mvp
          AND other.all_star_appearances >= tier.all_star_appearances) AS rate_at_or_above
FROM (SELECT mvp_awards > 0 AS has_mvp, all_star_appearances, count(*) AS players,
             count(*) FILTER (inducted_to_hof) AS inducted
      FROM distinct_players GROUP BY ALL) AS tier
