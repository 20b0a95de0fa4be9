"""Train a delay model on the bronze table and score new source files with the saved model."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.bronze.loader import is_from_files, parsed_deliveries
from skytally.config import DEFAULT, Config
from skytally.models.features import LABEL, timetable_features
from skytally.models.linear import LinearModel, chance
from skytally.models.training import fit_logistic, training_set
from skytally.months import Month
from skytally.sources.drop import LandingZone
from skytally.sources.month_table import MonthTable


def train_delay_model(
    bronze_df: DataFrame, model_path: str, config: Config = DEFAULT
) -> None:
    """Train a delay classifier on the timetable features of all bronze rows and save it to a new path."""
    features = timetable_features("FlightDate", config)
    training_data = training_set(bronze_df.withColumns(features), LABEL, list(features))
    fit_logistic(training_data).save(bronze_df.sparkSession, model_path)


def score_deliveries(
    model_path: str,
    landing_dir: str,
    months: Iterable[Month],
    predictions_table: MonthTable,
    config: Config = DEFAULT,
) -> None:
    """Write the bronze rows from the files for ``months`` with a ``probability``, replacing earlier predictions."""
    model = LinearModel.load(predictions_table.spark, model_path)
    features = timetable_features("FlightDate", config)
    landing_zone = LandingZone(predictions_table.spark, landing_dir, config)
    files = landing_zone.files_of(months)
    with parsed_deliveries(landing_zone.records(files), files, config) as parsed:
        probability = chance(model.score()).alias("probability")
        scored_df = model.with_effects(parsed.rows.withColumns(features)).select(
            *parsed.rows.columns, probability
        )
        predictions_table.replace_rows(is_from_files(files), scored_df, parsed.sizes)


def build_scoring_report(predictions: DataFrame) -> DataFrame:
    """Return the flight count, delay count, mean predicted probability and Brier score for each source file."""
    return predictions.groupBy("source_file").agg(
        F.count("*").alias("flights"),
        F.sum(LABEL).alias("delayed"),
        F.avg("probability").alias("mean_probability"),
        F.expr(f"avg(pow(probability - {LABEL}, 2)) AS brier_score"),
    )
