"""Row filters for admission to staging, shared by staging, its audit and the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH, COVERED_LEAGUE, PLAYER


@dataclass(frozen=True)
class AdmissionRule:
    required: tuple[str, ...]
    league_column: str | None = None
    categories: tuple[str, ...] = ()

    def conditions(self) -> dict[str, str]:
        """Return the SQL predicates that a row must satisfy, in order, keyed by rejection reason."""
        conditions = {}
        if self.league_column:
            conditions["other_league"] = f"{self.league_column} = '{COVERED_LEAGUE}'"
        conditions["missing_key"] = " AND ".join(
            f"`{key}` IS NOT NULL" for key in self.required
        )
        if self.categories:
            categories_sql = ", ".join(f"'{category}'" for category in self.categories)
            conditions["other_category"] = f"category IN ({categories_sql})"
        return conditions

    def predicate(self) -> str:
        return " AND ".join(self.conditions().values())


ADMISSION_RULES = {
    "all_star_data": AdmissionRule(("player_id", "season_id"), "league_id"),
    "bios": AdmissionRule(("bioid", "lastname")),
    "coach_awards": AdmissionRule(("coachid", "year"), "lgid"),
    "coaches": AdmissionRule(("coachid", "tmid", "year"), "lgid"),
    "drafts": AdmissionRule(("draftyear", "tmid"), "lgid"),
    "hall_of_fame": AdmissionRule(("hofid",), categories=(PLAYER, COACH)),
    "player_awards": AdmissionRule(("playerid", "year"), "lgid"),
    "playoff_results": AdmissionRule(("tmidwinner", "tmidloser", "year"), "lgidwinner"),
    "team_results": AdmissionRule(("tmid", "year"), "lgid"),
}


def filter_admitted_rows(df: DataFrame, table: str) -> DataFrame:
    """Filter a raw table by its admission rule, which can be pushed down to the Parquet scan."""
    return df.filter(ADMISSION_RULES[table].predicate())


def rejection_reason(table: str) -> Column:
    """Return the name of the first condition that a raw row fails, or null for an admitted row."""
    conditions = ADMISSION_RULES[table].conditions().items()
    reason_exprs = [
        F.when(F.expr(predicate), None).otherwise(reason)
        for reason, predicate in conditions
    ]
    return F.coalesce(*reason_exprs)
