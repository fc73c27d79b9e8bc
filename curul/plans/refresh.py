"""Refreshing published tables whose inputs have changed, and only those."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from curul.plans import bills as B
from curul.plans import profiles as P
from curul.plans import sessions as S
from curul.session import new_version
from curul.sinks.parts import content_digest, read_manifest, write_manifest

Tables = Mapping[str, DataFrame]


def _hub(t: Tables) -> DataFrame:
    return P.hub_frame(t["candidate"], t["elected"])


#: Per published table, the inputs that it reads and how it is built from them.
STEPS: dict[str, tuple[list[str], Callable[[Tables], DataFrame]]] = {
    "profile_extra_data": (
        ["candidate", "elected", "education", "judgment", "asset"],
        lambda t: P.extra_data_frame(_hub(t), t["education"], t["judgment"], t["asset"]),
    ),
    "district_seat_counts": (["candidate", "elected", "district"], lambda t: P.district_frame(t["district"], _hub(t))),
    "party_history": (["candidate", "elected", "affiliation"], lambda t: P.party_history_frame(_hub(t), t["affiliation"])),
    "bill_authorship": (["bill"], lambda t: B.authorship_frame(t["bill"])),
    "bill_current_status": (["bill", "bill_tracking"], lambda t: B.current_status_frame(t["bill"], t["bill_tracking"])),
    "plenary_sessions": (["roll_call"], lambda t: S.plenary_frame(t["roll_call"])),
    "attendance_metrics_by_member": (["roll_call_mark"], lambda t: S.member_attendance_metrics(t["roll_call_mark"])),
}
INPUTS = sorted({name for inputs, _ in STEPS.values() for name in inputs})


def refresh_changed(spark: SparkSession, inputs: Tables, base: str) -> DataFrame:
    """Bring the tables published under ``base`` up to date.

    Each is stored with a digest of the inputs it was built from, which ignores the
    order of rows but not repeated ones. A table is built again only if that digest has
    changed. New tables become visible together, after the last one is written; if a
    step fails, all stay as they were. Returns ``(table_name, rebuilt, rows)``.
    """
    digests = {name: ",".join(df.columns) + ":" + df.agg(content_digest(df.columns)).first()[0] for name, df in inputs.items()}
    published = read_manifest(spark, base)
    current, rebuilt = {}, {}
    for name, (reads, build) in STEPS.items():
        digest = " ".join(f"{r}={digests[r]}" for r in reads)
        rebuilt[name] = name not in published or published[name][2] != digest
        if rebuilt[name]:
            path = f"{base}/{name}/{new_version()}"
            build(inputs).write.parquet(path)
            current[name] = (path, spark.read.parquet(path).count(), digest)
        else:
            current[name] = published[name]
    if any(rebuilt.values()):
        write_manifest(spark, base, current)
    return spark.createDataFrame([(n, rebuilt[n], current[n][1]) for n in STEPS], "table_name string, rebuilt boolean, rows bigint")


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A published table as of the last refresh."""
    return spark.read.parquet(read_manifest(spark, base)[name][0])
