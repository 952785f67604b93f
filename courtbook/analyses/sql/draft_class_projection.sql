-- Each class's score so far, plus the average score of every career season that it has yet to play.
WITH classes AS (
    SELECT draft_year, count(*) AS players,
           greatest((SELECT max(season_year) FROM accolade_points) - draft_year + 1, 0)
               AS seasons_observed
    FROM stage_drafts
    WHERE player_id IS NOT NULL
    GROUP BY draft_year
),
earned AS (
    SELECT draft_year AS class_year, season_year - draft_year + 1 AS career_season, points
    FROM stage_drafts JOIN accolade_points USING (player_id)
    WHERE season_year >= draft_year
),
rates AS (
    SELECT career_season,
           sum(points) / (SELECT sum(players) FROM classes WHERE seasons_observed >= career_season)
               AS rate
    FROM earned
    GROUP BY career_season
)
SELECT *, (score_so_far + score_to_come) / players AS projected_avg_score
FROM classes,
LATERAL (SELECT coalesce(sum(points), 0)::BIGINT AS score_so_far
         FROM earned WHERE class_year = draft_year),
LATERAL (SELECT coalesce(sum(rate * players), 0) AS score_to_come
         FROM rates WHERE career_season > seasons_observed)
