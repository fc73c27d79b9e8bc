"""Parallel scan of many multi-table SQLite files.

A Python data source: the driver reads only each file's table schema and looks
up a few row ids in its index; every input partition is one range of row ids of
one file, read by an executor with the standard ``sqlite3`` module and handed to
Spark in Arrow batches. Files must sit on storage every executor can reach.
Text-typed columns stay text.
"""

from __future__ import annotations

import glob
import heapq
import math
import sqlite3
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQLite declared-type affinities and the Spark type each maps to.
AFFINITY_TYPES = [("INT", "bigint"), ("CHAR", "string"), ("CLOB", "string"), ("TEXT", "string"),
                  ("BLOB", "binary"), ("REAL", "double"), ("FLOA", "double"), ("DOUB", "double"),
                  ("BOOL", "boolean")]


def spark_type_of(declared: str | None) -> str:
    """Spark type of a SQLite declared column type, by SQLite's affinity rules."""
    d = (declared or "").upper()
    for marker, t in AFFINITY_TYPES:
        if marker in d:
            return t
    return "string"


def table_schema(path: str, table: str) -> str:
    with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
        cols = con.execute(f'PRAGMA table_info("{table}")').fetchall()
    if not cols:
        raise ValueError(f"table {table!r} not found in {path}")
    return ", ".join(f"`{c[1]}` {spark_type_of(c[2])}" for c in cols)


#: Rows of an Arrow batch, and the fewest bytes that a row is taken to fill in a file.
BATCH_ROWS, LEAST_ROW_BYTES = 10_000, 16


def rowid_ranges(con: sqlite3.Connection, table: str, rows: int) -> list[tuple[int, int]]:
    """Ranges that hold every row id of a table, each with at most ``rows`` ids where
    the file's size allows for that many ranges. The widest range is halved again and
    again, and each half shrunk to the ids in it, so gaps between ids make no ranges."""
    first, last = con.execute(f'SELECT min(rowid), max(rowid) FROM "{table}"').fetchone()
    if first is None:
        return []
    size = con.execute("PRAGMA page_count").fetchone()[0] * con.execute("PRAGMA page_size").fetchone()[0]
    most = math.ceil(size / LEAST_ROW_BYTES / rows)
    widest = [(first - last, first, last)]
    while len(widest) < most and -widest[0][0] >= rows:
        _, lo, hi = heapq.heappop(widest)
        middle = (lo + hi) // 2
        left = con.execute(f'SELECT max(rowid) FROM "{table}" WHERE rowid <= ?', (middle,)).fetchone()[0]
        right = con.execute(f'SELECT min(rowid) FROM "{table}" WHERE rowid > ?', (middle,)).fetchone()[0]
        heapq.heappush(widest, (lo - left, lo, left))
        heapq.heappush(widest, (right - hi, right, hi))
    return sorted((lo, hi) for _, lo, hi in widest)


def _column(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Values as SQLite stored them, whatever the column's declared type, in Spark's type for it."""
    if pa.types.is_string(kind):
        values = [v if v is None or isinstance(v, str) else str(v) for v in values]
    elif pa.types.is_boolean(kind):
        values = [None if v is None else bool(v) for v in values]
    return pa.array(values, kind)


class RowidRange(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        self.path, self.lo, self.hi = path, lo, hi


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.paths = sorted(p for pat in options["paths"].split(",") for p in glob.glob(pat.strip()))
        self.table = options["table"]
        self.rows_per_partition = int(options.get("rowsPerPartition", "250000"))
        self.schema = schema

    def partitions(self) -> Sequence[InputPartition]:
        parts = []
        for path in self.paths:
            with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
                exists = con.execute(
                    "SELECT count(*) FROM sqlite_master WHERE type = 'table' AND name = ?", (self.table,)
                ).fetchone()[0]
                if not exists:
                    continue
                parts += [RowidRange(path, lo, hi) for lo, hi in rowid_ranges(con, self.table, self.rows_per_partition)]
        return parts

    def read(self, partition: RowidRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no file holds the table
            return
        names = ", ".join(f'"{f.name}"' for f in self.schema.fields)
        schema = to_arrow_schema(self.schema)
        with sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True) as con:
            found = con.execute(
                f'SELECT {names} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?', (partition.lo, partition.hi)
            )
            while rows := found.fetchmany(BATCH_ROWS):
                columns = [_column(values, field.type) for values, field in zip(zip(*rows), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


class SqliteDataSource(DataSource):
    """``spark.read.format("sqlite_tables").option("paths", glob).option("table", name)``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_tables"

    def schema(self) -> str:
        first = sorted(p for pat in self.options["paths"].split(",") for p in glob.glob(pat.strip()))
        for path in first:
            try:
                return table_schema(path, self.options["table"])
            except ValueError:
                continue
        raise ValueError(f"table {self.options['table']!r} is in none of the files")

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteReader(self.options, schema)


def read_sqlite(spark: SparkSession, paths: str, table: str, rows_per_partition: int = 250_000) -> DataFrame:
    """One table read from every SQLite file matching ``paths`` (a glob, or
    several separated by commas), unioned; files without the table are skipped."""
    spark.dataSource.register(SqliteDataSource)
    return (
        spark.read.format("sqlite_tables")
        .option("paths", paths)
        .option("table", table)
        .option("rowsPerPartition", str(rows_per_partition))
        .load()
    )


def read_source_databases(spark: SparkSession, paths: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Every listed table from every source file, as one DataFrame per table."""
    return {t: read_sqlite(spark, paths, t) for t in tables}
