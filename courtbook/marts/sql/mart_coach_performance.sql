-- Coach careers, summed over every pairing of a stint, a biography and an opened team season.
WITH paired AS (
    SELECT coach_id, coalesce(first_name || ' ' || last_name, coach_id) AS coach_name,
           count(DISTINCT season_year) AS seasons_coached, count(DISTINCT team_id) AS teams_coached,
           sum(season_wins)::BIGINT AS career_wins, sum(season_losses)::BIGINT AS career_losses,
           sum(games_coached)::BIGINT AS career_games_coached,
           sum(playoff_wins)::BIGINT AS career_playoff_wins,
           sum(playoff_losses)::BIGINT AS career_playoff_losses,
           round(1000 * career_wins / nullif(career_games_coached, 0)) / 1000 AS career_win_pct,
           min(season_year) AS first_season, max(season_year) AS last_season,
           last_season - first_season + 1 AS tenure_years,
           sum(o_pts)::BIGINT AS total_team_points, sum(o_asts)::BIGINT AS total_team_assists,
           sum(o_stl)::BIGINT AS total_team_steals, sum(o_blk)::BIGINT AS total_team_blocks,
           sum(o_oreb)::BIGINT AS total_team_off_rebounds,
           sum(o_dreb)::BIGINT AS total_team_def_rebounds,
           sum(o_reb)::BIGINT AS total_team_rebounds, sum(d_pts)::BIGINT AS total_opponent_points,
           sum(d_asts)::BIGINT AS total_opponent_assists,
           sum(d_stl)::BIGINT AS total_opponent_steals, sum(d_blk)::BIGINT AS total_opponent_blocks,
           sum(d_reb)::BIGINT AS total_opponent_rebounds,
           count(*) FILTER (playoff <> '') AS playoff_appearances,
           round(1000 * playoff_appearances / seasons_coached) / 1000 AS playoff_appearance_rate,
           count(*) FILTER (playoff = 'F') AS finals_appearances,
           sum(attendance)::BIGINT AS total_attendance
    FROM stage_coach_info
    LEFT JOIN stage_bios ON bio_id = coach_id
    LEFT JOIN admitted_seasons ON tmid = if(stint = 1, team_id, NULL) AND year = season_year
    GROUP BY 1, 2
)
SELECT paired.*, prizes.*, hof_id IS NOT NULL AS inducted_to_hof, induction_year,
       20 * coach_of_year_awards + 5 * playoff_appearances + 10 * finals_appearances
           + if(inducted_to_hof, 50, 0)
           + if(career_win_pct > 0.6, 15, if(career_win_pct > 0.5, 5, 0)) AS coach_score
FROM paired
LEFT JOIN stage_hall_of_fame ON hof_id = coach_id AND category = 'Coach',
LATERAL (SELECT count(*) AS coach_of_year_awards, min(award_year) AS first_award_year,
                max(award_year) AS last_award_year
         FROM stage_coach_awards AS won WHERE won.coach_id = paired.coach_id) AS prizes
