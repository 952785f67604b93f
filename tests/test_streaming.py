"""Streams end at the batch result, whatever the order of arrival and wherever they are stopped."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from courtbook.plans.definitions import get_definition_sql
from courtbook.sources.warehouse import Warehouse
from courtbook.streaming.allstar_intake import stream_allstar_intake
from courtbook.streaming.running_totals import (
    stream_award_counts,
    stream_draft_upsert,
    stream_playoff_runs,
)
from tests.support.comparison import assert_matches_sql, values
from tests.support.faults import stopping_at
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import make_rows, write_table


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (stream_award_counts, "player_awards", "award_counts"),
        (stream_draft_upsert, "drafts", "draft_entries"),
        (stream_playoff_runs, "playoff_results", "playoff_depths"),
        (stream_allstar_intake, "all_star_data", "allstar_intake"),
    ],
)
def test_no_row_is_lost_or_counted_twice(
    spark, sources, tmp_path, job, source, last_table
):
    tables = generate_edge_case_tables(seed=4)
    for name in tables.keys() - {source}:
        write_table(tmp_path / f"{name}.parquet", name, tables[name])
    run = partial(job, spark, str(tmp_path), f"{tmp_path}/warehouse", files_per_batch=1)

    def arrive(part):
        path = tmp_path / f"{source}.parquet" / f"part-{part}.parquet"
        write_table(path, source, tables[source][part::3])

    arrive(0)
    with stopping_at(last_table, published=True):
        run()
    arrive(1)
    with stopping_at(last_table, published=False):
        run()
    arrive(2)
    complete_dir = sources(**tables)
    for _ in range(2):
        assert_matches_sql(
            run().toArrow(), get_definition_sql(job.__name__), complete_dir
        )


def write_award_file(folder, name):
    """Put a file in place in one step, as a sender must for a stream that is running."""
    draft = folder / f"{name}.draft"
    path = folder / "player_awards.parquet" / f"{name}.parquet"
    write_table(draft, "player_awards", make_rows("playerid", "a"))
    path.parent.mkdir(exist_ok=True)
    return draft.rename(path)


def test_a_stream_starts_without_files_and_takes_files_of_any_age(spark, tmp_path):
    run = partial(stream_award_counts, spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert run().collect() == []
    write_award_file(tmp_path, "recent")
    assert values(run(), "total_awards") == [1]
    os.utime(write_award_file(tmp_path, "from-the-archive"), (1, 1))
    assert values(run(), "total_awards") == [2]


def test_a_polling_stream_takes_in_files_until_it_is_stopped(spark, tmp_path):
    run = partial(stream_award_counts, spark, str(tmp_path), f"{tmp_path}/warehouse")
    write_award_file(tmp_path, "first")
    with ThreadPoolExecutor() as pool:
        job = pool.submit(run, poll_every="1 second")
        try:
            while not (spark.streams.active or job.done()):
                time.sleep(0.1)
            (query,) = spark.streams.active
            query.processAllAvailable()
            write_award_file(tmp_path, "second")
            query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(job.result(), "total_awards") == [2]


def test_a_deeper_series_renormalises_its_year_only(spark, tmp_path):
    series = "year round tmidwinner tmidloser"
    arrivals = [
        make_rows(series, (1990, "CFR", "A", "B"), (1991, "CFR", "A", "B")),
        make_rows(series, (1990, "CF", "A", "C")),
    ]
    for number, arrival in enumerate(arrivals):
        path = tmp_path / "playoff_results.parquet" / f"part-{number}.parquet"
        write_table(path, "playoff_results", arrival)
        runs = stream_playoff_runs(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert values(runs, "playoff_year team_id deepest_round_normalized") == [
        (1991, "A", 7),
        (1991, "B", 5),
        (1991, "C", 7),
        (1992, "A", 7),
        (1992, "B", 7),
    ]
    second_write = spark.read.parquet(f"{tmp_path}/warehouse/playoff_runs/version=2")
    assert set(values(second_write, "playoff_year")) == {1991}


def test_all_stars_are_stored_by_route_with_the_id_they_came_with(
    spark, sources, tmp_path
):
    games = make_rows(
        "player_id league_id", ("typo", "NBA"), ("lost", "NBA"), ("typo", "ABA")
    )
    source_dir = sources(
        all_star_data=games,
        allstar_id_corrections=make_rows("old_id new_id", ("typo", "star")),
        bios=make_rows("bioid", "star", "star"),
    )
    stream_allstar_intake(spark, source_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    accepted = warehouse.table("allstar_intake").read()
    assert values(accepted, "player_id filed_id") == [("star", "typo")]
    set_aside = warehouse.table("quarantine_allstars").read()
    assert values(set_aside, "player_id route") == [
        ("lost", "orphan"),
        ("typo", "rejected"),
    ]
