"""The warehouse's declared data tests. Failures are reported, but never cause rows to be dropped."""

from courtbook.functions.codes import COACH, PLAYER
from courtbook.quality.checks import AcceptedValues, NotNull, Relationship, Unique

# Accepted codes. Others are known to occur, such as conference 'EC' and round 'RR'.
ACCEPTED_CONFERENCES = ("E", "W")
ACCEPTED_ROUNDS = ("CFR", "CSF", "CF", "F", "SF", "QF", "DF", "DSF", "DT")

DECLARED_CHECKS = (
    NotNull("stage_bios", "bio_id"),
    Unique("stage_bios", "bio_id"),
    NotNull("stage_coach_info", "coach_id"),
    NotNull("stage_coach_info", "team_id"),
    NotNull("stage_coach_info", "season_year"),
    Relationship("stage_coach_info", "team_id", "stage_regular_season", "team_id"),
    NotNull("stage_drafts", "draft_overall_pick"),
    NotNull("stage_drafts", "team_id"),
    NotNull("stage_hall_of_fame", "hof_id"),
    AcceptedValues("stage_hall_of_fame", "category", (PLAYER, COACH)),
    NotNull("stage_player_awards", "player_id"),
    Relationship("stage_player_awards", "player_id", "stage_bios", "bio_id"),
    NotNull("stage_allstars", "player_id"),
    Relationship("stage_allstars", "player_id", "stage_bios", "bio_id"),
    NotNull("stage_playoffs", "winner_team_id"),
    NotNull("stage_playoffs", "loser_team_id"),
    AcceptedValues("stage_playoffs", "playoff_round", ACCEPTED_ROUNDS),
    NotNull("stage_regular_season", "team_id"),
    NotNull("stage_regular_season", "season_year"),
    AcceptedValues("stage_regular_season", "conference_id", ACCEPTED_CONFERENCES),
    NotNull("mart_coach_performance", "coach_id"),
    Unique("mart_coach_performance", "coach_id"),
    NotNull("mart_player_accolades", "player_id"),
    NotNull("mart_draft_performance", "player_id"),
    Unique("mart_draft_performance", "player_id"),
    NotNull("mart_draft_performance", "draft_overall_pick"),
    NotNull("mart_playoff_trends", "team_id"),
    NotNull("mart_playoff_trends", "playoff_year"),
)
