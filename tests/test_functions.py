"""Unit tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtbook.functions.codes import normalized_conference, round_order
from courtbook.functions.dates import decade_label, parse_slash_date
from courtbook.functions.numbers import dollars, rounded_ratio
from courtbook.functions.scoring import WIN_PCT_BONUSES, tiered_bonus, weighted_score
from courtbook.functions.text import folded, match_key, deletion_neighbourhood_keys


@pytest.fixture
def check(spark):
    """Return a helper asserting that ``func`` maps the inputs in each ``cases`` key to its value."""

    def assert_cases(func, input_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{i} {dtype}" for i, dtype in enumerate(input_types.split())
        )
        input_rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        input_df = spark.createDataFrame(input_rows, schema)
        results = input_df.select(func(*map(F.col, input_df.columns))).collect()
        assert dict(zip(cases, (result[0] for result in results), strict=True)) == cases

    return assert_cases


def as_date(_):
    return parse_slash_date("c0")


def test_parses_dates_with_optional_zero_padding_and_surrounding_spaces(check):
    format_cases = dict.fromkeys(
        ["1963/02/07", "1963/2/7", " 1963/2/07  "], date(1963, 2, 7)
    )
    edge_cases = {"0001/1/1": date(1, 1, 1), "1582/10/10": date(1582, 10, 10)}
    check(
        as_date, "string", format_cases | edge_cases | {"2000/2/29": date(2000, 2, 29)}
    )


def test_invalid_or_malformed_dates_parse_to_null(check):
    invalid = ["1963/02/30", "1900/2/29", "0000/01/01", "1963/13/1", "1963/0/1"]
    malformed = [
        "1963-02-07",
        "63/2/7",
        "1963/002/7",
        "1963/2/7\n",
        "\t1963/2/7",
        "",
        None,
    ]
    check(as_date, "string", dict.fromkeys(invalid + malformed))


def test_first_and_last_era_are_open_ended(check):
    eras = {
        1900: "1940s-1950s",
        1959: "1940s-1950s",
        1960: "1960s",
        2009: "2000s",
        2031: "2010s",
    }
    check(decade_label, "long", eras)


def test_ratios_use_half_up_rounding(check):
    ratios = {(1001, 2000): 0.501, (-1001, 2000): -0.501, (2, 3): 0.667}
    check(
        rounded_ratio,
        "long long",
        ratios | dict.fromkeys([(1, 0), (None, 2), (1, None)]),
    )


def test_dollars_round_halves_away_from_zero(check):
    amounts = {
        1234.5: "12.35",
        -1234.5: "-12.35",
        1234.49: "12.34",
        9e15: "90000000000000.00",
    }
    null_cases = dict.fromkeys([1e16, float("inf"), float("nan"), None])
    check(
        dollars,
        "double",
        {cents: Decimal(text) for cents, text in amounts.items()} | null_cases,
    )


def test_bonus_thresholds_are_exclusive(check):
    bonuses = {0.5: 0, 0.501: 5, 0.6: 5, 0.601: 15, None: 0}
    check(lambda win_pct: tiered_bonus(win_pct, WIN_PCT_BONUSES), "double", bonuses)


def test_weighted_score_treats_true_as_one_and_null_as_zero(check):
    scores = {(2, True): 56, (2, False): 6, (None, None): 0}
    check(lambda *_: weighted_score({"c0": 3, "c1": 50}), "long boolean", scores)


def test_round_order_is_zero_for_unknown_rounds(check):
    check(
        round_order,
        "string",
        {"RR": 1, "DSF": 2, "CF": 6, "F": 7, "DT": 0, "f": 0, None: 0},
    )


def test_source_conference_takes_precedence_over_division_and_override(check):
    conferences = {
        ("", "ED", "LAL", 1983): "",
        (None, "ED", "LAL", 1983): "EC",
        (None, "CD", "AAA", 1950): "WC",
        (None, None, "LAL", 1983): "WC",
        (None, None, "LAL", 1984): "Unknown",
    }
    check(normalized_conference, "string string string long", conferences)


def test_case_folding_preserves_accents_and_inner_spaces(check):
    check(folded, "string", {" ÉMILE  Roe ": "émile  roe", "\tAl": "\tal", None: None})


def test_match_key_strips_accents_and_non_alphanumeric_characters(check):
    keys = {
        "O'Roe-2": "oroe2",
        "Kałüstøth": "kalustoth",
        "ÉMILE": "emile",
        "Юрий": "юрий",
    }
    check(match_key, "string", keys | dict.fromkeys([" - ", "", None]))


def test_strings_within_one_edit_share_a_key(check):
    matches = {
        ("abcd", text): True for text in ("abcd", "abd", "abxcd", "axcd", "acbd")
    }
    non_matches = {("abcd", text): False for text in ("ab", "axyd")}

    def have_common_key(left, right):
        return F.arrays_overlap(
            deletion_neighbourhood_keys(left), deletion_neighbourhood_keys(right)
        )

    check(have_common_key, "string string", matches | non_matches)
