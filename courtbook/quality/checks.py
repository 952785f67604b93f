"""Declarative data tests, all evaluated in one Spark job.

Every test type can be expressed in terms of value counts. Each model is scanned once to emit the
values its tests need, one aggregation counts them per test and value, and a second sums the
failures. There are no joins, and skewed values are partially aggregated before the shuffle.
Tests on the same key column share a group (``tally``), so its values are emitted only once.
"""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.operators.reshape import union_all

logger = logging.getLogger(__name__)

# Maps each check group to the expression counted for each (model, column).
_FailureCounts = dict[Hashable, dict[tuple[str, str], Column]]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data test on a single model column."""

    name: ClassVar[str]
    model: str
    column: str

    def counted_value(self) -> Column:
        """Return the expression to count. Rows where it is null are excluded."""
        return F.col(self.column)

    def parent_columns(self) -> Mapping[str, str]:
        """Return the referenced columns that feed ``parent_count``, keyed by model."""
        return {}

    def tally(self) -> Hashable:
        """Return the group key. Checks with the same key have their values counted together."""
        return self

    @abstractmethod
    def failures(self, row_count: Column, parent_count: Column) -> Column:
        """Return the failure count for one value, given its row and parent row counts."""


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once per row in which the column is null."""

    name = "not_null"

    def counted_value(self) -> Column:
        return F.when(F.col(self.column).isNull(), "")

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class Unique(Check):
    """Fails once per duplicated non-null value."""

    name = "unique"

    def tally(self) -> Hashable:
        return self.model, self.column

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return F.when(row_count > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct non-null value that is not in ``accepted``."""

    name = "accepted_values"
    accepted: tuple[str, ...]

    def is_violated(self) -> Column:
        return ~F.col(self.column).isin(*self.accepted)

    def counted_value(self) -> Column:
        return F.when(self.is_violated(), F.col(self.column))

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once per row whose non-null foreign key is missing from the parent model."""

    name = "relationships"
    parent_model: str
    parent_column: str

    def parent_columns(self) -> Mapping[str, str]:
        return {self.parent_model: self.parent_column}

    def tally(self) -> Hashable:
        return self.parent_model, self.parent_column

    def failures(self, row_count: Column, parent_count: Column) -> Column:
        return F.when(parent_count == 0, row_count)


def run_checks(checks: Sequence[Check], models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and whether it ``passed``."""
    groups = _build_failure_counts(checks)
    grouped_values = _count_values(groups, models).groupBy("tally", "value")
    slots = range(max(map(len, groups.values())))
    counts_df = grouped_values.agg(
        *[F.count_if(F.col("slot") == n).alias(f"rows_{n}") for n in slots]
    )
    totals = [
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("test_name"),
            _total_failures(groups, check).alias("failures"),
        )
        for check in checks
    ]
    results_df = counts_df.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )
    return results_df.withColumn("passed", F.col("failures") == 0)


def log_results(results_df: DataFrame) -> None:
    """Log each failed check and a summary. Collects only one row per check to the driver."""
    results = results_df.collect()
    failed = [result for result in results if not result.passed]
    for model, column, test_name, failures, _ in failed:
        logger.warning(
            "Test %s of %s.%s failed %d times", test_name, model, column, failures
        )
    num_passed = len(results) - len(failed)
    logger.info(
        "%d data tests ran: %d passed, %d failed", len(results), num_passed, len(failed)
    )


def _build_failure_counts(checks: Sequence[Check]) -> _FailureCounts:
    groups = defaultdict(dict)
    for check in checks:
        groups[check.tally()][check.model, check.column] = check.counted_value()
        for model, column in check.parent_columns().items():
            groups[check.tally()][model, column] = F.col(column)
    return groups


def _total_failures(groups: _FailureCounts, check: Check) -> Column:
    counts = {
        source: F.col(f"rows_{slot}")
        for slot, source in enumerate(groups[check.tally()])
    }
    parent_count = sum(
        (counts[parent] for parent in check.parent_columns().items()), F.lit(0)
    )
    failures = check.failures(counts[check.model, check.column], parent_count)
    group_failures = F.when(
        F.col("tally") == list(groups).index(check.tally()), failures
    )
    return F.coalesce(F.sum(group_failures), F.lit(0))


def _count_values(groups: _FailureCounts, models: Mapping[str, DataFrame]) -> DataFrame:
    def build_struct(group_id: int, slot: int, value: Column) -> Column:
        return F.struct(
            F.lit(group_id).alias("tally"),
            value.cast("string").alias("value"),
            F.lit(slot).alias("slot"),
        )

    model_structs = defaultdict(list)
    for group_id, sources in enumerate(groups.values()):
        for slot, ((model, _), value) in enumerate(sources.items()):
            model_structs[model].append(build_struct(group_id, slot, value))
    value_dfs = [
        models[model].select(F.inline(F.array(*structs)))
        for model, structs in model_structs.items()
    ]
    return union_all(value_dfs).filter(F.col("value").isNotNull())
