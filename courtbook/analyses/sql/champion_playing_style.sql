-- The mean standard score of champions and of playoff teams in each factor and decade.
WITH parts AS (
    SELECT year, tmid, unnest([
        {factor: 'team_shooting', part: o_fgm + coalesce(o_3pm, 0) / 2, whole: o_fga},
        {factor: 'team_turnovers', part: o_to, whole: o_fga + o_to + 0.44::DOUBLE * o_fta},
        {factor: 'team_rebounding', part: o_oreb, whole: o_oreb + d_dreb},
        {factor: 'team_free_throws', part: o_ftm, whole: o_fga},
        {factor: 'opponent_shooting', part: d_fgm + coalesce(d_3pm, 0) / 2, whole: d_fga},
        {factor: 'opponent_turnovers', part: d_to, whole: d_fga + d_to + 0.44::DOUBLE * d_fta},
        {factor: 'opponent_rebounding', part: d_oreb, whole: d_oreb + o_dreb},
        {factor: 'opponent_free_throws', part: d_ftm, whole: d_fga}
    ], recursive := true), bool_or(playoff <> '') OVER (PARTITION BY year, tmid) AS qualified
    FROM admitted_seasons
),
standardized AS (
    SELECT year + 1 AS playoff_year, tmid AS team_id, factor, qualified,
           (rate - avg(rate) OVER season) / stddev_pop(rate) OVER season AS distance
    FROM (SELECT year, tmid, factor, qualified, sum(part) / sum(whole) AS rate
          FROM parts WHERE part > 0 AND whole > part GROUP BY ALL)
    WINDOW season AS (PARTITION BY year, factor)
    QUALIFY count(DISTINCT rate) OVER season > 1
)
SELECT decade AS playoff_decade, factor,
       count(*) FILTER (won_championship) AS champions,
       avg(distance) FILTER (won_championship) AS champion_edge,
       count(*) FILTER (qualified) AS playoff_teams,
       avg(distance) FILTER (qualified) AS playoff_team_edge
FROM standardized
JOIN year_decades ON year = playoff_year
LEFT JOIN playoff_runs USING (playoff_year, team_id)
GROUP BY ALL
