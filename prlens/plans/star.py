"""The star schema of one input folder, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prlens.operators import marts
from prlens.operators.serving import StarView
from prlens.operators.staging import stage_pull_requests
from prlens.sources.tables import read_raw_prs, read_registry


@dataclass(frozen=True)
class Star:
    """Staging, the three marts and the serving view, built from the raw zone."""

    registry: DataFrame
    staging: DataFrame
    dim_repositories: DataFrame
    dim_authors: DataFrame
    fact: DataFrame

    @property
    def view(self) -> DataFrame:
        """The joined serving view, row by row."""
        return marts.star_view(self.fact, self.dim_authors)

    @property
    def serving(self) -> StarView:
        """The serving view for aggregation before the author join."""
        return StarView(self.fact, self.dim_authors)


def star_from_raw(raw: DataFrame, registry: DataFrame) -> Star:
    staging = stage_pull_requests(raw)
    return Star(
        registry=registry,
        staging=staging,
        dim_repositories=marts.dim_repositories(staging, registry),
        dim_authors=marts.dim_authors(staging),
        fact=marts.fact_pull_requests(staging, registry),
    )


def star_from_tables(spark: SparkSession, tables_dir: str) -> Star:
    return star_from_raw(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))
