-- Each season of an unknown team code, compared with every uncoached team season of its record.
WITH spelt AS (
    SELECT *, [team_id[:cut] || team_id[cut + 2:] FOR cut IN range(length(team_id) + 1)] AS slips
    FROM audit_coach_records
)
SELECT orphan.team_id, count(DISTINCT orphan.season_year) AS seasons,
       count(DISTINCT team.season_year) AS matched_seasons,
       if(count(DISTINCT team.team_id) = 1, min(team.team_id), NULL) AS suggested_team_id
FROM spelt AS orphan
LEFT JOIN spelt AS team
       ON team.coach_rows = 0 AND team.season_year = orphan.season_year
      AND team.team_wins = orphan.coach_wins AND team.team_losses = orphan.coach_losses
      AND list_has_any(team.slips, orphan.slips)
WHERE orphan.team_id NOT IN (SELECT tmid FROM admitted_seasons)
GROUP BY orphan.team_id
