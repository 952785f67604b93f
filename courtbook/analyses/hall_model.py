"""Cross-validated logistic regression model of Hall of Fame induction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.marts.players import COUNTERS, last_accolade_year
from courtbook.marts.subjects import Subjects
from courtbook.operators.cross_validation import cross_validate_logistic
from courtbook.operators.reshape import create_small_dataframe
from courtbook.runtime.scratch import materialize_with_metrics
from courtbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = (*COUNTERS, "years_of_accolades", "years_since_last_accolade")


def hall_of_fame_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    folds: int = 5,
    penalty: float = 0.001,
) -> DataFrame:
    """Predict an out-of-fold induction probability for each decorated player.

    Held-out quality metrics and the influence of each feature are logged and written to the
    ``hall_model_report`` table. Influence is the change in log odds per standard deviation. Features
    are log-scaled with asinh, as a tenth award is less informative than a first. Years since the
    last accolade is included to account for players who are not yet eligible.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    first_accolade_year = F.least("first_award_year", "first_all_star_year")
    players, metrics = materialize_with_metrics(
        marts.decorated_players(), latest_year=F.max(last_accolade_year())
    )
    examples = players.withColumns(
        {
            "fold": F.pmod(F.xxhash64("player_id"), F.lit(folds)),
            "years_of_accolades": last_accolade_year() - first_accolade_year,
            "years_since_last_accolade": (metrics["latest_year"] or 0)
            - last_accolade_year(),
        }
    )
    features = {name: F.asinh(name) for name in _FEATURE_COLUMNS}
    cv_result = cross_validate_logistic(
        examples, features, "inducted_to_hof", "fold", penalty
    )

    report_rows = [("quality", *entry) for entry in cv_result.quality.items()]
    report_rows += [("influence", *entry) for entry in cv_result.influence.items()]
    for section, measure, value in report_rows:
        logger.info("Hall of Fame model %s, %s: %s", section, measure, value)
    report_table = Warehouse(spark, warehouse_dir).table("hall_model_report")
    report_table.replace(
        create_small_dataframe(
            spark, report_rows, "section string, measure string, value double"
        )
    )
    return cv_result.predictions.select(
        "player_id",
        "inducted_to_hof",
        "fold",
        F.col("probability").alias("hof_probability"),
    )
