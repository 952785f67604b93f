-- Spells of consecutive years, within which a year minus its rank stays the same.
SELECT coach_id, team_id, min(season_year) AS first_season, max(season_year) AS last_season,
       count(DISTINCT season_year) AS seasons, sum(season_wins)::BIGINT AS wins,
       sum(season_losses)::BIGINT AS losses, sum(playoff_wins)::BIGINT AS playoff_wins,
       row_number() OVER (PARTITION BY coach_id ORDER BY first_season, team_id) AS spell_number
FROM (SELECT *,
             season_year - dense_rank() OVER (PARTITION BY coach_id, team_id ORDER BY season_year)
                 AS spell
      FROM stage_coach_info)
GROUP BY coach_id, team_id, spell
