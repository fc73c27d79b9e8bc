"""Reading the raw tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curul.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table.

    The scan is lazy: Catalyst pushes later filters and projections into it, so
    only the referenced columns and matching row groups are read.
    """
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several tables of a dataset folder into a ``{name: DataFrame}`` dataset."""
    return {n: read_table(spark, root, n) for n in names}
