-- Coaching stints in the covered league. Games are null if any of their four parts is.
SELECT coachid AS coach_id, year AS season_year, tmid AS team_id, lgid AS league_id, stint,
       won AS season_wins, lost AS season_losses,
       won + lost + post_wins + post_losses AS games_coached,
       coalesce(post_wins, 0) AS playoff_wins, coalesce(post_losses, 0) AS playoff_losses
FROM coaches
WHERE lgid = 'NBA' AND coachid IS NOT NULL AND tmid IS NOT NULL AND year IS NOT NULL
