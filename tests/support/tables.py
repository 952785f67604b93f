"""Helpers for building small raw tables from rows that specify only the columns a test needs."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtbook.sources.schemas import SCHEMAS

Rows = Iterable[Mapping[str, object]]

# Minimal values for a row to pass the staging filters. All other columns default to null.
_DEFAULTS = {
    "all_star_data": {"league_id": "NBA", "season_id": 1990},
    "bios": {"firstname": "Sam", "lastname": "Doe"},
    "coach_awards": {"lgid": "NBA", "year": 1990},
    "coaches": {"lgid": "NBA", "year": 1990, "tmid": "AAA", "stint": 1},
    "drafts": {"lgid": "NBA", "draftyear": 1990, "tmid": "AAA", "draftoverall": 1},
    "hall_of_fame": {"category": "Player", "year": 2005},
    "player_awards": {"lgid": "NBA", "year": 1990},
    "playoff_results": {
        "lgidwinner": "NBA",
        "year": 1990,
        "tmidwinner": "AAA",
        "tmidloser": "ZZZ",
    },
    "team_results": {"lgid": "NBA", "year": 1990, "tmid": "AAA"},
}


def make_rows(columns: str, *values: object) -> list[dict]:
    """Build row dicts from space-separated column names and tuples (scalars for one column)."""
    names = columns.split()
    return [
        dict(zip(names, row if len(names) > 1 else [row], strict=True))
        for row in values
    ]


def read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def write_table(path: Path, table: str, rows: Rows) -> None:
    filled_rows = [{**_DEFAULTS.get(table, {}), **row} for row in rows]
    unknown_columns = {name for row in filled_rows for name in row} - set(
        SCHEMAS[table].names
    )
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(filled_rows, to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(source_dir: Path, **tables: Rows) -> str:
    """Write every raw table to ``source_dir``. Tables that are not provided are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(source_dir)
