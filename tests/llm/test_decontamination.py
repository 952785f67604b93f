"""Tests for containment-based decontamination against a brute-force reference."""

import pytest
from pyspark.sql import functions as F

from courtbook.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.support import (
    TEXT_SCHEMA,
    apply_random_edits,
    create_df,
    get_executed_plan,
    generate_text,
    get_shingles,
)
from tests.support.comparison import values

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = "which of the following statements about the passage is true"
ITEMS = [
    *[(i, generate_text(i, 14 + 9 * i)) for i in range(12)],
    *[(20 + i, f"{TEMPLATE} {generate_text(20 + i, i)}") for i in range(12)],
    *[
        (40, generate_text(0, 14)),
        (40, generate_text(0, 14)),
        (None, generate_text(1, 23)),
    ],
    *[(41, None), (42, ""), (43, "two words")],
]
DOCS = [
    *[
        (
            100 * edits + item_id,
            f"{generate_text(500 + item_id, 60 * item_id)} {apply_random_edits(text, edits, edits)} end",
        )
        for item_id, text in ITEMS[:24]
        for edits in range(4)
    ],
    (
        1000,
        f"{generate_text(700, 60_000)}\n{ITEMS[0][1].upper().replace(' ', ',  ')} {generate_text(701, 9)}",
    ),
    (1001, " ".join(ITEMS[0][1].split()[:12])),
    (1002, " ".join(ITEMS[0][1].split()[:11])),
    *[
        (1003, ITEMS[3][1]),
        (1003, ITEMS[3][1]),
        (1003, generate_text(702, 50)),
        (None, ITEMS[4][1]),
    ],
    *[
        (1004, None),
        (1005, ""),
        (1006, "Two words!"),
        (1007, "more than two words are here"),
    ],
]


def brute_force_contamination(text, items):
    doc_shingles = set(get_shingles(text))
    item_shingles = {
        (item_id, frozenset(get_shingles(item_text))) for item_id, item_text in items
    }
    scores = {
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, shingles in item_shingles
        if shingles
    }
    return {
        (item_id, containment) for item_id, containment in scores if containment >= 0.8
    }


@pytest.mark.parametrize(
    "items", [ITEMS, ITEMS[8:12]], ids=["all items", "short signatures"]
)
def test_contamination_matches_brute_force(spark, items):
    marked_df = mark_contamination(
        create_df(spark, DOCS, TEXT_SCHEMA), create_df(spark, items, ITEM_SCHEMA)
    )
    rows = marked_df.collect()
    assert len(rows) == len(DOCS) and 0 < sum(row.contaminated for row in rows) < len(
        DOCS
    )
    for row in rows:
        expected = brute_force_contamination(row.text, items)
        assert set(map(tuple, row.leaks)) == expected and len(row.leaks) == len(
            expected
        )
        assert row.contaminated == bool(expected)
        assert row.containment == max(
            (containment for _, containment in expected), default=0
        )
    assert "Python" not in get_executed_plan(marked_df)


def test_preserves_clean_rows_despite_column_name_collisions(spark):
    docs = create_df(spark, DOCS[-10:], TEXT_SCHEMA).withColumns(
        {"key": F.lit(1), "leaks": F.lit("own")}
    )
    clean_df = drop_contaminated(docs, create_df(spark, ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id") == [1002, 1003, 1004, 1005, 1007]


def test_empty_inputs_have_no_contamination(spark):
    docs = create_df(spark, DOCS[-4:], TEXT_SCHEMA)
    items = create_df(spark, ITEMS, ITEM_SCHEMA)
    assert (
        values(mark_contamination(docs, items.limit(0)), "contaminated") == [False] * 4
    )
    assert mark_contamination(docs.limit(0), items).isEmpty()
