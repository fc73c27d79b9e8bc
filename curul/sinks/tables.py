"""Writing result tables.

Published tables are never overwritten in place: each write goes to a new
version folder, so a job may read the table that it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curul.operators.checks import enforce
from curul.session import new_version, warehouse_dir


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder holding every version of table ``name``."""
    return f"{(root or warehouse_dir(spark)).rstrip('/')}/{name}"


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def newest_version(spark: SparkSession, base: str) -> str | None:
    """Name (``v...``) of the newest complete version under ``base``. Only the
    folders are listed, so the cost doesn't grow with the tables."""
    place, files = _folder(spark, base)
    if not files.exists(place):
        return None
    names = (status.getPath().getName() for status in files.listStatus(place))
    for name in sorted((n for n in names if n.startswith("version=")), reverse=True):
        if files.exists(_folder(spark, f"{base}/{name}/_SUCCESS")[0]):
            return name.removeprefix("version=")
    return None


def write_version(df: DataFrame, base: str, check: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write ``df`` as the newest version under ``base`` and return its path.

    A version counts once it holds Spark's success marker. With a ``check``,
    which returns a report of violations, the marker is set only after the
    written table has passed; else ``CheckFailed`` is raised and the version
    before stays the newest."""
    spark = df.sparkSession
    target = f"{base}/version=v{new_version(newest_version(spark, base))}"
    mark = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    df.write.option(mark, str(check is None).lower()).parquet(target)
    if check is not None:
        enforce(check(spark.read.parquet(target)))
        marker, files = _folder(spark, f"{target}/_SUCCESS")
        files.create(marker).close()
    return target


def publish_table(
    df: DataFrame, name: str, root: str | None = None, check: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Write ``df`` as a new version of table ``name``, see ``write_version``, and
    return the written table read back, so later steps start from durable data
    rather than from a long lineage. ``root`` defaults to the session's warehouse
    folder."""
    spark = df.sparkSession
    return spark.read.parquet(write_version(df, table_root(spark, name, root), check))


def read_latest(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest complete version of table ``name``, or None if it has none."""
    base = table_root(spark, name, root)
    version = newest_version(spark, base)
    return None if version is None else spark.read.parquet(f"{base}/version={version}")
