"""SQL versions of the staging models, since persistent catalog views must be defined in SQL."""

from courtbook.sources.schemas import SCHEMAS
from courtbook.staging.admission import ADMISSION_RULES
from courtbook.staging.layer import STAGING_VIEWS
from courtbook.staging.models import (
    DRAFT_PREFERENCE,
    DRAFT_TIE_BREAKERS,
    build_staging_select_exprs,
)


def build_view_query(view: str, raw_database: str, lookup_database: str) -> str:
    """Build the query for a staging view over the catalog's raw and correction tables."""
    table = STAGING_VIEWS[view]
    columns = ", ".join(build_staging_select_exprs(table, SCHEMAS[table].names))
    base_query = f"SELECT {columns} FROM {raw_database}.{table} WHERE {ADMISSION_RULES[table].predicate()}"
    if view == "stage_drafts":
        return _deduplicate_draft_entries_sql(base_query)
    if view == "stage_allstars":
        return _correct_ids_sql(base_query, lookup_database)
    return base_query


def _deduplicate_draft_entries_sql(base_query: str) -> str:
    """Build a query that keeps the top-ranked draft entry for each player.

    Filtering on the row number lets each task keep only one entry per player before the shuffle.
    """
    order_by = ", ".join([*DRAFT_PREFERENCE, *DRAFT_TIE_BREAKERS])
    return f"""
        SELECT * EXCEPT (place)
        FROM (
            SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY {order_by}) AS place
            FROM ({base_query})
        )
        WHERE place = 1"""


def _correct_ids_sql(base_query: str, database: str) -> str:
    return f"""
        SELECT coalesce(canonical_id, new_id, player_id) AS player_id, filed.* EXCEPT (player_id)
        FROM ({base_query}) AS filed
        LEFT JOIN {database}.allstar_id_corrections ON player_id = old_id
        LEFT JOIN {database}.player_id_composite_corrections
            ON player_id = source_id AND first_name = source_first_name"""
