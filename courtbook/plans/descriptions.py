"""Model and column descriptions published to the catalog."""

MODEL_DESCRIPTIONS = {
    "allstar_id_corrections": "The right id for each wrong id in the all-star records.",
    "player_id_composite_corrections": "The right id for an all-star id with a given first name.",
    "stage_bios": "Biographies that have an id and a last name.",
    "stage_coach_info": "Coaching stints by coach, team and season.",
    "stage_coach_awards": "Awards won by identified coaches.",
    "stage_drafts": "The standing draft entry of each player.",
    "stage_hall_of_fame": "Inductions of identified players and coaches.",
    "stage_player_awards": "Awards won by identified players.",
    "stage_allstars": "All-star selections under corrected ids, with box scores.",
    "stage_playoffs": "Playoff series by the calendar year in which they were played.",
    "stage_regular_season": "Team seasons with records and box score totals.",
    "mart_player_accolades": "Honours and draft entries of decorated or drafted players.",
    "mart_draft_performance": "Career scores of drafted players, beside their class and pick.",
    "mart_coach_performance": "Career records, honours and scores of coaches.",
    "mart_playoff_trends": "Playoff runs by team and year, with the season that led to them.",
}

# A column has the same meaning in every model. Self-explanatory columns are omitted.
COLUMN_DESCRIPTIONS = {
    "bio_id": "The id of a person, player or coach. The source may repeat it.",
    "player_id": "The biography id of the player.",
    "coach_id": "The id of the coach, which is a biography id if the coach has one.",
    "hof_id": "The id of the inducted player or coach.",
    "team_id": "The team code, which changes when a club moves.",
    "winner_team_id": "The code of the team that won the series.",
    "loser_team_id": "The code of the team that lost the series.",
    "old_id": "The wrong id, as it was filed. It is listed once.",
    "new_id": "The id that replaces it, and is not corrected again.",
    "source_id": "The id as it was filed, which several people may share.",
    "source_first_name": "The first name that tells which of these people is meant.",
    "canonical_id": "That person's own id. It wins over a correction of the id alone.",
    "coach_name": "The first and last name from the coach's biography, if there is one.",
    "birth_date": "The day of birth, or null if the source gives no real date.",
    "death_date": "The day of death, as the unchecked text of the source.",
    "category": "The role in which the person was inducted: Player or Coach.",
    "conference_id": "The conference code as recorded, null in the years before conferences.",
    "playoff_round": "The round code of the series, or of the last that a team season reached.",
    "season_year": "The year in which the season started.",
    "award_year": "The year in which the honoured season started.",
    "playoff_year": "The calendar year of the playoffs, one more than the season year.",
    "stint": "1 for the coach who opened the season, and higher for those who took over.",
    "games_coached": "Regular-season and playoff games, or null if any part is unknown.",
    "made_playoffs": "Whether the season has a playoff code.",
    "draft_overall_pick": "The overall pick number, or 0 if it is unknown.",
    "draft_round": "The round of the draft, or 99 for a dispersal draft.",
    "total_awards": "All awards won, including those that have a counter of their own.",
    "inducted_to_hof": "Whether the person is in the Hall of Fame in this role.",
    "draft_pick_score": "The weighted sum of the career honours of the player.",
    "avg_class_score": "The mean score over the rows of the draft year.",
    "total_class_score": "The sum of the scores over the rows of the draft year.",
    "class_size": "The rows of the draft year. Picks who never played are not among them.",
    "players_at_pick": "The rows with this overall pick number, over all years.",
    "notable_players_at_pick": "The names on the three best rows of this pick number.",
    "notable_players_in_class": "The names on the three best rows of this draft year.",
    "career_win_pct": "Regular-season wins over all games coached, playoff games included.",
    "playoff_appearances": "Seasons that the coach opened and that led to the playoffs.",
    "playoff_appearance_rate": "Playoff appearances over the seasons coached.",
    "coach_score": "The weighted sum of honours and playoff results, plus a bonus for winning.",
    "deepest_round_order": "The deepest round played, from 1 to 7, or 0 for an unknown one.",
    "deepest_round_normalized": "The deepest round, shifted so that the last of its year is 7.",
    "playoff_decade": "The era of the playoff year, from 1940s-1950s to 2010s.",
    "won_championship": "Whether the team won a series of the final round that year.",
    "conference_normalized": "The conference, taken from the division in years without any.",
    "total_teams_that_year": "All teams of the league in that season.",
}
