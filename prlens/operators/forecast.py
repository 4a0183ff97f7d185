"""How long a pull request takes to merge, learned from earlier ones.

Times are compared by the logarithm of one plus their hours, so that a day more
matters for a quick merge and not for a slow one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.operators.lifecycle import MICROS_PER_HOUR, PULL_REQUEST, registered_rows
from prlens.operators.timelines import with_running_sums
from prlens.workspace import ensure_checkpoint_dir

# A repository or author with so many merges counts half by its own median, half by that of all.
HALF_TRUSTED = 20


def _learning_end(merged: DataFrame):
    """The earliest opening by which at least 80% of merged pull requests had opened; None without any."""
    openings = merged.groupBy(F.unix_micros("opened_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    total = merged.count()
    reached = with_running_sums(openings.withColumn("everyone", F.lit(0)), "everyone", "at", {"opened": "n"})
    return reached.where(F.col("opened") * 5 >= total * 4).agg(F.timestamp_micros(F.min("at"))).first()[0]


def _own_share(median: Column | str, n: Column | str) -> Column:
    return F.col(median) * F.col(n) / (F.col(n) + HALF_TRUSTED)


def merge_time_forecast(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Forecast hours to merge of open pull requests, and of the last fifth merged as a test.

    The forecast is the median of all, moved by how far the repository's median and
    then the author's lie from it, the less the fewer merges they have. It is learned
    from pull requests merged before any of the test ones opened. ``median_hrs`` is
    the plain median of the same ones, for comparison. Both are 0 where nothing was merged.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    latest = F.max(F.struct("updated_at", "snapshot_at", "merged_at", "closed_at"))
    prs = registered_rows(raw, registry).groupBy(*PULL_REQUEST).agg(
        F.min("created_at").alias("opened_at"), F.min("user.id").alias("author"), latest.alias("latest")) \
        .where("latest.merged_at IS NOT NULL OR latest.closed_at IS NULL") \
        .withColumn("merged_at", F.col("latest.merged_at")).drop("latest")
    waited = F.greatest(F.unix_micros("merged_at") - F.unix_micros("opened_at"), F.lit(0)) / MICROS_PER_HOUR
    prs = prs.withColumn("actual_hrs", F.when(F.col("merged_at").isNotNull(), waited)).checkpoint()

    end = F.lit(_learning_end(prs.where("merged_at IS NOT NULL"))).cast("timestamp")
    learned = prs.where(F.col("merged_at") <= end).withColumn("took", F.log1p("actual_hrs"))
    usual = F.lit(learned.agg(F.percentile_approx("took", 0.5)).first()[0] or 0.0)
    median = [F.percentile_approx(F.col("took") - F.col("expected"), 0.5).alias("median"), F.count(F.lit(1)).alias("n")]
    by_repository = learned.withColumn("expected", usual).groupBy("repository_name").agg(*median).select(
        "repository_name", _own_share("median", "n").alias("repository_moves"))
    expected = usual + F.col("repository_moves")
    by_author = learned.join(by_repository, "repository_name").withColumn("expected", expected).groupBy("author") \
        .agg(*median).select("author", _own_share("median", "n").alias("author_moves"))

    asked = prs.where(F.col("merged_at").isNull() | (F.col("opened_at") > end))
    moved = usual + F.coalesce("repository_moves", F.lit(0.0)) + F.coalesce("author_moves", F.lit(0.0))
    return asked.join(by_repository, "repository_name", "left").join(by_author, "author", "left").select(
        "repository_name", F.col("id").alias("pr_id"),
        F.when(F.col("merged_at").isNull(), "open").otherwise("test").alias("role"), "actual_hrs",
        F.greatest(F.expm1(moved), F.lit(0.0)).alias("predicted_hrs"), F.expm1(usual).alias("median_hrs"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean error over the test rows, in logarithms, of the forecast and of the plain median."""
    def error(column: str) -> Column:
        return F.avg(F.abs(F.log1p(column) - F.log1p("actual_hrs")))

    return forecasts.where("role = 'test'").agg(
        F.count(F.lit(1)).alias("tested"), error("predicted_hrs").alias("forecast_error"),
        error("median_hrs").alias("median_error"))
