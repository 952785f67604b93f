"""Build and test the whole warehouse."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.scoring import (
    COACH_WEIGHTS,
    PLAYER_WEIGHTS,
    Weights,
    get_weights_from_metadata,
)
from courtbook.marts.coaches import coach_performance
from courtbook.marts.drafts import draft_performance
from courtbook.marts.players import player_accolades
from courtbook.marts.playoffs import playoff_trends
from courtbook.operators.reshape import create_small_dataframe, union_all
from courtbook.quality.checks import log_results, run_checks
from courtbook.quality.suite import DECLARED_CHECKS
from courtbook.runtime.scratch import materialize
from courtbook.runtime.session import run_concurrently
from courtbook.sources.csv_files import require_valid_corrections
from courtbook.sources.schemas import CORRECTION_SCHEMAS, SOURCE_SCHEMAS
from courtbook.sources.tables import read_table, validate_source_columns
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import STAGING_VIEWS, Staging

Models = Mapping[str, DataFrame]
StoreFn = Callable[[str, Callable[[], DataFrame]], DataFrame]

RESULTS_TABLE = "data_test_results"


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    build_id: str = "",
    player_weights: Weights = PLAYER_WEIGHTS,
    coach_weights: Weights = COACH_WEIGHTS,
) -> DataFrame:
    """Rebuild lookups, staging views and marts, test them, and list each model with its row count.

    Each table is replaced atomically, so an interrupted build is safe to rerun. Rerunning with the
    same ``build_id`` skips the tables that were already written.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def store(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        table = warehouse.table(name)
        return (
            table.read()
            if table.has_write(build_id)
            else table.replace(build_fn(), build_id)
        )

    validate_source_columns(spark, source_dir, [*SOURCE_SCHEMAS, *CORRECTION_SCHEMAS])
    lookups = build_lookups(spark, source_dir, store)
    staging = Staging(spark, source_dir, **lookups)
    for view in STAGING_VIEWS:
        staging.publish(view)
    marts = build_marts(staging, store, player_weights, coach_weights)
    views = {view: staging.model(view) for view in STAGING_VIEWS}
    results = store(RESULTS_TABLE, partial(run_checks, DECLARED_CHECKS, views | marts))
    log_results(results)
    return _summarize_models(
        {"lookup": lookups, "staging": views, "mart": marts}, results
    )


def data_test_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared data tests and store the results in ``data_test_results``.

    Existing marts are tested as stored. Missing marts are computed and tested without being
    published.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def read_or_build(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        table = warehouse.table(name)
        if table.exists():
            return table.read()
        # Materialize the player mart because the draft mart reads it several times.
        return (
            materialize(build_fn()) if name == "mart_player_accolades" else build_fn()
        )

    staging = Staging(spark, source_dir)
    marts = build_marts(staging, read_or_build)
    views = {view: staging.model(view) for view in STAGING_VIEWS}
    results = warehouse.table(RESULTS_TABLE).replace(
        run_checks(DECLARED_CHECKS, views | marts)
    )
    log_results(results)
    return results


def load_stored_weights(warehouse: Warehouse) -> dict[str, Weights]:
    """Return the weights used to build the stored marts, as keyword arguments for a rebuild."""
    draft_table, coach_table = map(
        warehouse.table, ("mart_draft_performance", "mart_coach_performance")
    )
    return {
        "player_weights": get_weights_from_metadata(
            draft_table.read(), "draft_pick_score", PLAYER_WEIGHTS
        ),
        "coach_weights": get_weights_from_metadata(
            coach_table.read(), "coach_score", COACH_WEIGHTS
        ),
    }


def count_rows(models: Models) -> DataFrame:
    """Compute the ``row_count`` of each non-empty ``model`` in a single job."""
    tagged_dfs = [
        df.select(F.lit(model).alias("model")) for model, df in models.items()
    ]
    return union_all(tagged_dfs).groupBy("model").agg(F.count("*").alias("row_count"))


def _summarize_models(layers: Mapping[str, Models], results: DataFrame) -> DataFrame:
    model_rows = [
        (model, layer, "view" if layer == "staging" else "table")
        for layer, models in layers.items()
        for model in models
    ]
    row_counts = count_rows(ChainMap(*layers.values()))
    failure_counts = results.groupBy("model").agg(
        F.count_if(~F.col("passed")).alias("failed_tests")
    )
    schema = "model string, layer string, materialized string"
    report = create_small_dataframe(results.sparkSession, model_rows, schema)
    return (
        report.join(row_counts, "model", "left")
        .join(failure_counts, "model", "left")
        .fillna(0)
    )


def build_lookups(
    spark: SparkSession, source_dir: str, store: StoreFn
) -> dict[str, DataFrame]:
    def read_and_validate(name: str) -> DataFrame:
        corrections = read_table(spark, source_dir, name)
        require_valid_corrections({name: corrections})
        return corrections

    jobs = [
        partial(store, name, partial(read_and_validate, name))
        for name in CORRECTION_SCHEMAS
    ]
    return dict(zip(CORRECTION_SCHEMAS, run_concurrently(spark, jobs), strict=True))


def build_marts(
    staging: Staging,
    store: StoreFn,
    player_weights: Weights = PLAYER_WEIGHTS,
    coach_weights: Weights = COACH_WEIGHTS,
) -> dict[str, DataFrame]:
    """Build the marts concurrently, running the draft mart after the player mart it depends on."""
    marts = {}

    def build_mart(
        name: str, model_fn: Callable[..., DataFrame], *inputs: object
    ) -> None:
        marts[name] = store(name, partial(model_fn, *inputs))

    def run_with_stored_drafts(
        model_fn: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        staging.store_drafts()
        return model_fn(staging, *inputs)

    def build_player_and_draft_marts() -> None:
        build_mart("mart_player_accolades", run_with_stored_drafts, player_accolades)
        accolades = marts["mart_player_accolades"]
        build_mart(
            "mart_draft_performance",
            run_with_stored_drafts,
            draft_performance,
            accolades,
            player_weights,
        )

    build_coach_mart = partial(
        build_mart, "mart_coach_performance", coach_performance, staging, coach_weights
    )
    build_playoff_mart = partial(
        build_mart, "mart_playoff_trends", playoff_trends, staging
    )
    run_concurrently(
        staging.spark,
        [build_player_and_draft_marts, build_coach_mart, build_playoff_mart],
    )
    return marts
