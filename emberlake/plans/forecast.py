"""Forecast of each country's monthly vegetation fires.

A country's yearly total follows the straight line through its last years, and each month takes
its usual share of the year.  Run it as ``python -m emberlake.plans.forecast --lake <path>
--model <path> --last-year 2023`` to learn, store the model and report its error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.labels import VEGETATION_FIRE
from emberlake.operators import lake, models
from emberlake.plans.tables import staged_detections
from emberlake.session import checkpointed, get_or_create, new_work_dir

LAST_YEAR = 2023
# Years that the trend and the monthly shares are learned from.
LEARNED_YEARS = 5


def monthly_fires(staged: DataFrame) -> DataFrame:
    """Vegetation-fire detections per country, acq_year and month."""
    fires = staged.where(F.col("observation_type_description") == VEGETATION_FIRE)
    return fires.groupBy("country", "acq_year", F.month("acq_timestamp").alias("month")).agg(F.count(F.lit(1)).alias("fires"))


def learn_seasons(monthly: DataFrame, last_year: int = LAST_YEAR, years: int = LEARNED_YEARS) -> DataFrame:
    """Learn from monthly counts up to ``last_year``; one row per country and month.

    Years without a fire count as 0.  ``level`` and ``slope`` give the yearly total, counted in
    years from ``last_year``; ``share`` is the month's part of it, 0 for a country without fires
    in the learned years.
    """
    past = monthly.where(F.col("acq_year") <= last_year)
    recent = past.where(F.col("acq_year") > last_year - years)
    countries = past.select("country").distinct()
    totals = countries.withColumn("acq_year", F.explode(F.sequence(F.lit(last_year - years + 1), F.lit(last_year)))).join(
        recent.groupBy("country", "acq_year").agg(F.sum("fires").alias("fires")), ["country", "acq_year"], "left")
    fires, age = F.coalesce("fires", F.lit(0)), F.col("acq_year") - last_year
    trend = totals.groupBy("country").agg(
        F.regr_intercept(fires, age).alias("level"), F.regr_slope(fires, age).alias("slope"), F.sum(fires).alias("total"))
    months = trend.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(
        recent.groupBy("country", "month").agg(F.sum("fires").alias("fires")), ["country", "month"], "left")
    share = F.when(F.col("total") > 0, F.coalesce("fires", F.lit(0)) / F.col("total")).otherwise(0.0)
    return months.select("country", "month", "level", "slope", share.alias("share"), F.lit(last_year).alias("last_year"))


def forecast(seasons: DataFrame, year: int) -> DataFrame:
    """The predicted count of each country and month of ``year``; never negative."""
    total = F.greatest(F.col("level") + F.col("slope") * (F.lit(year) - F.col("last_year")), F.lit(0.0))
    return seasons.select("country", "month", (total * F.col("share")).alias("predicted"))


def compare(predicted: DataFrame, monthly: DataFrame, year: int) -> DataFrame:
    """Forecasts of ``year`` beside what happened and the same months of the year before."""
    def counts(of: int, name: str) -> DataFrame:
        return monthly.where(F.col("acq_year") == of).select("country", "month", F.col("fires").alias(name))

    both = predicted.join(counts(year, "actual"), ["country", "month"], "left").join(counts(year - 1, "previous"), ["country", "month"], "left")
    return both.fillna(0, ["actual", "previous"])


def mean_absolute_error(compared: DataFrame, column: str = "predicted") -> float | None:
    """How far ``column`` is from the actual counts on average."""
    return compared.agg(F.avg(F.abs(F.col(column) - F.col("actual")))).first()[0]


def _learn_and_compare(spark: SparkSession, staged: DataFrame, model_path: str, last_year: int) -> DataFrame:
    monthly = checkpointed(monthly_fires(staged))
    learn_seasons(monthly, last_year).write.mode("overwrite").parquet(model_path)
    return compare(forecast(spark.read.parquet(model_path), last_year + 1), monthly, last_year + 1)


def fire_forecast(spark: SparkSession, tables_dir: str, last_year: int = LAST_YEAR) -> DataFrame:
    """Each country's forecast for the months after ``last_year``, beside the actual counts."""
    return _learn_and_compare(spark, staged_detections(spark, tables_dir), new_work_dir(spark, "forecast-model"), last_year)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True)
    parser.add_argument("--model", required=True, help="folder for the learned model, which is replaced")
    parser.add_argument("--last-year", type=int, default=LAST_YEAR)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-forecast", args.master)
    compared = _learn_and_compare(spark, models.staging(lake.read(spark, args.lake)), args.model, args.last_year)
    print(f"mean absolute error {mean_absolute_error(compared)}, of last year's counts {mean_absolute_error(compared, 'previous')}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
