"""Aggregations: dedupe, per-key flags, counts and sums, shares and
dashboard counters.

Every aggregate is a hash aggregate with a partial (map-side) step, so a hot
key is combined before the shuffle instead of being sent whole to one task.
Child tables are aggregated before they are joined to their parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.functions.parse import month_label, share


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (NULLs compare equal)."""
    return df.distinct()


def highest_level(
    df: DataFrame,
    child: DataFrame,
    on: str,
    ladder: Sequence[tuple[str, str, str]],
    level_col: str,
    condition: Column,
    out: str,
    default: str,
) -> DataFrame:
    """One 0/1 flag per ladder rung ``(value, label, flag column)`` for child
    rows meeting ``condition`` with ``level_col`` equal to the rung's value,
    plus ``out``, the label of the highest flagged rung (``default`` if none).
    One aggregate computes every flag."""
    aggs = [
        F.max(F.when(condition & (F.col(level_col) == value), 1).otherwise(0)).alias(flag)
        for value, _, flag in ladder
    ]
    flags = child.groupBy(on).agg(*aggs)
    joined = df.join(flags, on=on, how="left")
    flag_cols = [F.coalesce(F.col(flag), F.lit(0)).cast("smallint").alias(flag) for _, _, flag in ladder]
    label = F.lit(default)
    for _, lab, flag in ladder:  # later (higher) rungs win
        label = F.when(F.coalesce(F.col(flag), F.lit(0)) == 1, F.lit(lab)).otherwise(label)
    return joined.select(*[F.col(c) for c in df.columns], *flag_cols, label.alias(out))


def count_children(df: DataFrame, child: DataFrame, on: str, predicates: Mapping[str, Column]) -> DataFrame:
    """Per named predicate, the number of child rows meeting it; 0 if none.
    Both counts come from one pass over the child table."""
    counts = child.groupBy(on).agg(*[F.count_if(p).alias(n) for n, p in predicates.items()])
    joined = df.join(counts, on=on, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns], *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in predicates]
    )


def sum_children(
    df: DataFrame, child: DataFrame, on: str, sums: Mapping[str, tuple[Column, Column]], dtype: str = "decimal(12,2)"
) -> DataFrame:
    """Per name, the sum of a value over child rows meeting a predicate:
    ``sums[name] = (predicate, value)``. 0 when no child row meets the
    predicate; NULL when some do but all their values are NULL."""
    aggs = []
    for n, (pred, value) in sums.items():
        aggs.append(F.sum(F.when(pred, value)).alias(n))
        aggs.append(F.count_if(pred).alias(f"__rows_{n}"))
    totals = child.groupBy(on).agg(*aggs)
    joined = df.join(totals, on=on, how="left")
    out = [
        F.when(F.coalesce(F.col(f"__rows_{n}"), F.lit(0)) == 0, F.lit(0).cast(dtype))
        .otherwise(F.col(n).cast(dtype))
        .alias(n)
        for n in sums
    ]
    return joined.select(*[F.col(c) for c in df.columns], *out)


def count_into_dimension(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: Column, out: str) -> DataFrame:
    """Count fact rows per dimension key; a dimension row with none stays NULL."""
    counts = fact.select(fact_key.alias("__k")).filter(F.col("__k").isNotNull()).groupBy("__k").agg(
        F.count(F.lit(1)).alias(out)
    )
    return dim.join(counts, on=F.col(dim_key) == F.col("__k"), how="left").drop("__k")


def concat_group(col: str | Column, sep: str = ",") -> Column:
    """Aggregate: the group's non-NULL strings sorted by code point and joined
    by ``sep``; duplicates are kept and an all-NULL group gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    joined = F.array_join(F.array_sort(F.collect_list(c)), sep)
    return F.when(F.count(c) > 0, joined)


# Attendance codes and the count column each feeds.
ATTENDANCE_CODES = {
    "present": "PRE",
    "absent": "AUS",
    "license_illness": "LE",
    "license_official": "LO",
    "license_personal": "LP",
    "fault": "FA",
    "dead": "F",
}


def status_metrics_from_counts(agg: DataFrame, key: str) -> DataFrame:
    """Attendance counts and percentages per key, from the number of its rows per code.

    ``count`` counts every row, NULL and unknown codes included, so the four
    percentages may add up to less than 100.
    """
    lic = F.col("license_illness") + F.col("license_official") + F.col("license_personal")
    oth = F.col("fault") + F.col("dead")

    def pct(part: Column) -> Column:
        return (part.cast("double") / F.col("count").cast("double")) * 100.0

    return agg.select(
        key,
        F.col("count").cast("bigint").alias("count"),
        *[F.col(n).cast("bigint").alias(n) for n in ATTENDANCE_CODES],
        lic.cast("bigint").alias("license_total"),
        oth.cast("bigint").alias("other_total"),
        pct(F.col("present")).alias("present_percentage"),
        pct(F.col("absent")).alias("absent_percentage"),
        pct(lic).alias("license_percentage"),
        pct(oth).alias("other_percentage"),
    )


def row_shares(df: DataFrame, parts: Sequence[str], total: str) -> DataFrame:
    """Add ``<part>_percentage`` = part / total * 100, 0.0 for a zero or NULL total."""
    return df.select("*", *[share(F.col(p), F.col(total)).alias(f"{p}_percentage") for p in parts])


def mean_of_shares(df: DataFrame, key: str, parts: Sequence[str], total: str) -> DataFrame:
    """Per key, over rows with ``total`` != 0: the row count and the unweighted
    mean of each ``<part>_percentage``."""
    return (
        df.filter(F.col(total) != 0)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("count"),
            *[F.avg(f"{p}_percentage").alias(f"{p}_percentage_mean") for p in parts],
        )
    )


def monthly_counts(df: DataFrame, date: str | Column, out: str = "total") -> DataFrame:
    """Rows per 'YYYY-MM' month of a date column; NULL dates are dropped."""
    d = F.col(date) if isinstance(date, str) else date
    return df.filter(d.isNotNull()).groupBy(month_label(d).alias("mes")).agg(F.count(F.lit(1)).alias(out))


def absence_rate(df: DataFrame, key: str | Column, present: Column, out: str = "porcentaje") -> DataFrame:
    """100 - 100 * sum(present) / count per key: a ratio of sums, so every row
    weighs the same and anything not present counts as absence."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k).agg(
        (F.lit(100.0) - F.lit(100.0) * F.try_divide(F.count_if(present).cast("double"), F.count(F.lit(1)).cast("double"))).alias(out)
    )


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; NULL is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("total"))


def monthly_outcomes(df: DataFrame, date: Column, yes: Column, quorum: Column) -> DataFrame:
    """Per month: rows with yes >= quorum and rows with yes < quorum. A NULL on
    either side counts in neither."""
    return (
        df.filter(date.isNotNull())
        .groupBy(month_label(date).alias("mes"))
        .agg(F.count_if(yes >= quorum).alias("aprobado"), F.count_if(yes < quorum).alias("desaprobado"))
    )


def capped_result(df: DataFrame, order: Sequence[str], n: int = 100, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a dashboard panel cap). With
    ``rank``, adds the 1-based position. Uses a global top-n, which Spark
    plans as a per-partition top-n followed by a single merge of n rows."""
    top = df.orderBy(*order).limit(n)
    if rank is None:
        return top
    from pyspark.sql import Window

    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
