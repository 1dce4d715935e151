"""The audit archive: server events and row changes, partitioned by date and loaded incrementally.

The archive stores `ops_log` and `employee_changes` with all their columns, so any job that reads
those logs can use it as an upstream source ahead of its input directory.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, to_date

from changeflow.functions.predicates import in_range
from changeflow.functions.times import timestamp_literal
from changeflow.operators.feeds import affects_row
from changeflow.operators.joins import union_by_name
from changeflow.operators.logs import deduplicate_log
from changeflow.sources.output import Output, Release
from changeflow.sources.schemas import mark_run_metadata
from changeflow.sources.tables import scan_table

DAY = "audit_date"

# For each log, the timestamp column that records arrival at the collector.
ARRIVAL_TIMES = {"ops_log": "received_at", "employee_changes": "ts"}


def with_audit_date(records: DataFrame, time: str) -> DataFrame:
    """Add the `audit_date` partition column, derived from the timestamp column `time`."""
    return mark_run_metadata(records.withColumn(DAY, to_date(time)), DAY)


def write_audits(
    release: Release, times: Mapping[str, str], **tables: DataFrame
) -> None:
    """Overwrite audit tables. Tables with a timestamp column in `times` are partitioned by date."""
    for name, records in tables.items():
        if name in times:
            release.replace(name, with_audit_date(records, times[name]), by_day=DAY)
        else:
            release.replace(name, records)


def archive_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str | None = None,
) -> DataFrame:
    """Append records that arrived before `cutoff` (ISO 8601) and are not yet archived.

    Records are partitioned by the date of their `ts`, even if they arrive late. Existing files are
    never rewritten, and rerunning a load with no new records is a no-op. Returns the archive's
    `loads` table, with each load's number, cutoff and count of added `records`.
    """
    archive = Output(spark, output_dir)
    cutoff_ts = timestamp_literal(cutoff) if cutoff else lit(None).cast("timestamp_ntz")
    load_no, is_rerun = _resolve_next_load(archive, cutoff_ts)
    with archive.release() as release:
        for name, arrival_col in ARRIVAL_TIMES.items():
            log = scan_table(spark, input_dir, name)
            records = log.filter(affects_row()) if name == "employee_changes" else log
            arrived_df = with_audit_date(
                records.filter(col(arrival_col) < cutoff_ts) if cutoff else records,
                "ts",
            )
            new_df = deduplicate_log(
                _exclude_archived(arrived_df, archive, name)
            ).withColumn("load_no", lit(load_no))
            release.append(
                name, mark_run_metadata(new_df, "load_no"), by_day=DAY, widen=True
            )

        added_count = union_by_name(
            release.added(name).select("seq") for name in ARRIVAL_TIMES
        ).count()
        load_cols = {
            "load_no": lit(load_no),
            "cutoff": cutoff_ts,
            "records": lit(added_count).cast("bigint"),
        }
        if added_count or not is_rerun:
            release.append(
                "loads",
                spark.range(0, 1, 1, 1).withColumns(load_cols).select(*load_cols),
            )
        else:
            release.cancel()
    return archive.read("loads")


def read_period(
    archive: Output, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Read both logs for an inclusive date range. Files for other dates are pruned."""
    start_date, end_date = (
        day and date.fromisoformat(day) for day in (first_day, last_day)
    )

    def read_log(name: str, **extra_cols: Column) -> DataFrame:
        period_df = archive.read(name).filter(
            in_range(DAY, at_least=start_date, up_to=end_date)
        )
        common_cols = lit(name).alias("source"), "seq", DAY, "load_no", "ts", "actor"
        return period_df.withColumns(extra_cols).select(*common_cols, *extra_cols)

    return union_by_name(
        [
            read_log("ops_log", action=col("event"), object_name=col("obj_name")),
            read_log(
                "employee_changes",
                action=col("op"),
                employee_id=coalesce("new_id", "old_id"),
            ),
        ]
    )


def audit_archive_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: str = "2025-03-20,2025-03-21",
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Run `archive_logs` for each of `cutoffs` and once with no cutoff, then read a date range."""
    archive_dir = Output(spark, output_dir).path
    for cutoff in [*filter(None, cutoffs.split(",")), None]:
        archive_logs(spark, input_dir, archive_dir, cutoff=cutoff)
    return read_period(Output(spark, archive_dir), first_day, last_day)


def _resolve_next_load(archive: Output, cutoff: Column) -> tuple[int, bool]:
    """Return the next load number and whether an earlier load used the same cutoff."""
    if "loads" not in archive:
        return 1, False
    is_rerun = bool_or(col("cutoff").eqNullSafe(cutoff))
    return tuple(archive.read("loads").agg(F.max("load_no") + 1, is_rerun).first())


def _exclude_archived(records: DataFrame, archive: Output, name: str) -> DataFrame:
    """Anti-join `records` against the archive, reading only `seq` for the dates they span."""
    if name not in archive:
        return records
    min_date, max_date = (
        records.agg(agg_fn(DAY)).scalar() for agg_fn in (F.min, F.max)
    )
    archived_df = archive.read(name).filter(
        in_range(DAY, at_least=min_date, up_to=max_date)
    )
    return records.join(archived_df.select("seq"), "seq", "left_anti")
