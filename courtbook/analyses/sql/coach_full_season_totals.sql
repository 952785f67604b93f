-- Team figures of the seasons that a coach opened and nobody took over.
SELECT coach_id, count(DISTINCT (team_id, season_year)) FILTER (is_full) AS full_seasons,
       count(*) FILTER (is_split) AS split_seasons,
       sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses,
       sum(o_pts)::BIGINT AS team_points, sum(d_pts)::BIGINT AS opponent_points,
       count(*) FILTER (playoff <> '') AS playoff_appearances,
       count(*) FILTER (playoff = 'F') AS finals_appearances
FROM (SELECT DISTINCT coach_id, team_id, season_year,
             (bool_or(stint > 1) OVER (PARTITION BY team_id, season_year)) IS TRUE AS is_split,
             bool_or(stint = 1) OVER (PARTITION BY team_id, season_year, coach_id)
                 AND NOT is_split AS is_full
      FROM stage_coach_info)
LEFT JOIN admitted_seasons ON tmid = if(is_full, team_id, NULL) AND year = season_year
GROUP BY coach_id
