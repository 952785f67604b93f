"""Test each operator against a brute-force reference on small random inputs and edge cases."""

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from courtbook.operators.combinations import skew_join_all
from courtbook.operators.effects import fit_crossed_effects
from courtbook.operators.graphs import connected_components, resolve_chains
from courtbook.operators.isotonic import fit_non_increasing
from courtbook.operators.joins import lookup, filter_duplicate_keys
from courtbook.operators.quantiles import exact_percentiles
from courtbook.operators.ranking import add_row_number, add_rank
from courtbook.operators.reshape import repeat_rows
from courtbook.operators.runs import add_streak_start
from tests.support.comparison import values
from tests.support.ridge import solve_exact_effects


@pytest.fixture
def draw():
    return random.Random(7)


def test_lookup_matches_null_to_null_but_not_to_empty_string(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value long")
    assert values(lookup(df, lookup_df, ["key"])) == [(None, 1), ("", None), ("a", 2)]
    assert values(lookup(df, lookup_df, ["key"], "anti")) == [""]


def test_filter_duplicate_keys_returns_all_rows_sharing_a_key(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), (0, 3), (1, 4), (1, 4)], "k long, v long"
    )
    assert values(filter_duplicate_keys(df, ["k"]), "v") == [1, 2, 4, 4]


def test_repeat_rows(spark):
    df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 3), ("d", None)], "v string, n long"
    )
    assert values(repeat_rows(df, "n")) == ["b", "c", "c", "c"]


@pytest.mark.parametrize("piece_rows", [1, 4, 100])
def test_skew_join_all_matches_plain_left_joins(spark, piece_rows):
    sizes = dict(enumerate(product([0, 1], [0, 1, 2, 25], [0, 1, 3, 9])))
    base_df, first_df, second_df = (
        spark.createDataFrame(
            [
                (key, i // 3)
                for key, counts in sizes.items()
                for i in range(counts[side])
            ],
            f"key long, value_{side} long",
        )
        for side in range(3)
    )
    expected_df = base_df.join(first_df, "key", "left").join(second_df, "key", "left")
    assert values(
        skew_join_all(base_df, [first_df, second_df], ["key"], piece_rows)
    ) == values(expected_df)


@pytest.mark.parametrize("sign", [1, -1])
def test_add_rank_counts_strictly_better_rows_in_group(spark, draw, sign):
    rows = [
        (draw.choice([None, "a", "b"]), draw.choice([None, -1, 0, 1, 5]))
        for _ in range(60)
    ]
    df = spark.createDataFrame(rows, "group string, value long")
    ranked = values(add_rank(df, "value", "rank", ["group"], descending=sign > 0))
    assert len(ranked) == len(rows)
    for group, value, rank in ranked:
        peers = [
            other
            for row_group, other in rows
            if row_group == group and other is not None
        ]
        assert rank == (
            None if value is None else 1 + sum(sign * (v - value) > 0 for v in peers)
        )


def test_add_row_number_is_consecutive_across_partitions(spark, draw):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes = {None: 30, "a": 1, "b": 150, "c": 20}
    expected = [
        (group, 10 * i, i + 1) for group, size in sizes.items() for i in range(size)
    ]
    shuffled = [row[:2] for row in draw.sample(expected, len(expected))]
    df = session.createDataFrame(shuffled, "group string, position long")
    assert values(add_row_number(df, ["group"], ["position"], "number")) == expected


def test_streak_ends_when_max_gap_is_exceeded(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 6), ("b", 7)], "key string, year long"
    )
    assert values(add_streak_start(df, ["key"], "year", "start", 2), "start") == [
        1,
        1,
        6,
        7,
    ]


def test_percentiles_interpolate_like_numpy(spark, draw):
    numbers = [float(draw.randrange(9)) for _ in range(24)]
    df = spark.createDataFrame(
        [(1, number) for number in [*numbers, None]], "g long, v double"
    )
    actual = exact_percentiles(df, ["g"], "v", low=0.1, middle=0.5, high=0.93).first()
    assert actual[1:] == pytest.approx(np.quantile(numbers, [0.1, 0.5, 0.93]))


def test_resolve_chains_follows_long_chains_and_detects_cycles(spark):
    edges = {node: node + 1 for node in range(70)}
    edges |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 103, 105: 35}

    def follow_chain(source):
        node, hops = source, 0
        while node in edges and hops <= len(edges):
            node, hops = edges[node], hops + 1
        return (source, None, None) if node in edges else (source, node, hops)

    df = spark.createDataFrame(list(edges.items()), "source long, target long")
    assert values(resolve_chains(df)) == sorted(map(follow_chain, edges))


def test_connected_components_on_path_star_and_random_graphs(spark, draw):
    path = draw.sample(range(60), 60)
    memberships = [(path[i + offset], i) for i in range(59) for offset in (0, 1)]
    memberships += [(member, 100) for member in range(100, 140)] * 2
    memberships += [
        (draw.randrange(200, 260), draw.randrange(200, 250)) for _ in range(70)
    ]
    components = []
    for group in {group for _, group in memberships}:
        members = {
            member for member, member_group in memberships if member_group == group
        }
        overlapping = [component for component in components if component & members]
        components = [component for component in components if not component & members]
        components.append(members.union(*overlapping))
    expected = [
        (member, min(nodes)) for nodes in components for member in nodes - {min(nodes)}
    ]

    null_rows = [(300, None), (301, None), (None, 100)]
    df = spark.createDataFrame(memberships + null_rows, "member long, group long")
    assert values(connected_components(df, "member", "group", "root")) == sorted(
        expected
    )


@pytest.mark.parametrize("range_bits", [3, 12])
def test_isotonic_fit_matches_min_max_formula(spark, draw, range_bits):
    groups = {
        group: [
            (position, draw.randrange(400 - position), draw.randrange(1, 4))
            for position in sorted(draw.sample(range(200), size))
        ]
        for group, size in {"a": 40, "b": 1, "c": 9}.items()
    }

    def fit_min_max(points, index):
        def weighted_mean(start, end):
            _, totals, weights = zip(*points[start : end + 1], strict=True)
            return Fraction(sum(totals), sum(weights))

        ends = range(index, len(points))
        return float(
            min(
                max(weighted_mean(start, end) for end in ends)
                for start in range(index + 1)
            )
        )

    df = spark.createDataFrame(
        [(group, *point) for group, points in groups.items() for point in points],
        "g string, x long, total long, n long",
    )
    fitted_df = fit_non_increasing(df, "g", "x", "total", "n", "fit", range_bits)
    expected = [
        fit_min_max(points, i) for points in groups.values() for i in range(len(points))
    ]
    assert [row[-1] for row in values(fitted_df, "g x fit")] == pytest.approx(expected)


@pytest.fixture
def observations(draw):
    return [
        (
            draw.randrange(12),
            draw.randrange(5),
            draw.uniform(-0.5, 0.5),
            draw.choice([1, 82, 5000]),
        )
        for _ in range(40)
    ]


_OBSERVATION_SCHEMA = "subject long, context long, outcome double, weight long"


def test_crossed_effects_match_exact_solution_within_tolerance(spark, observations):
    effects_df = fit_crossed_effects(
        spark.createDataFrame(observations, _OBSERVATION_SCHEMA), 50.0, 1e-4
    )
    assert dict(values(effects_df)) == pytest.approx(
        solve_exact_effects(observations, 50.0), abs=1e-4
    )


def test_fit_crossed_effects_raises_when_not_converged(spark, observations):
    with pytest.raises(RuntimeError, match="after 2 steps"):
        fit_crossed_effects(
            spark.createDataFrame(observations, _OBSERVATION_SCHEMA), 1.0, 1e-9, 2
        )
