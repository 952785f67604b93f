"""Synthetic test corpora and helpers. All words, languages and sites are fictional."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "ne", "sa", "ho", "yi"],
    "bb": ["sch", "ung", "ei", "ber", "zü", "lich", "pf", "au"],
    "cc": ["ak", "ir", "ot", "um", "en", "as", "oh", "iy"],
}


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(2)


def generate_words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(count)]


def generate_text(seed: int, count: int, language: str = "aa") -> str:
    return " ".join(generate_words(seed, count, language))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], ["typo"], [f"x{rng.random()}".replace(".", "")]]
        )
    return " ".join(words)


def get_shingles(text: str | None, size: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.from_arrow(table).create_view(name)
        return connection.sql(sql).fetchall()
