"""Load the person dimension from the person feed.

Each load deduplicates the feed to the latest row per key and one copy of each null-key row. See
``starloom.operators.scd`` for the change detection and minimum age rules.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.jobs.model import PERSON, PERSON_FEED, RUN_TIME
from starloom.operators.joins import lookup_join
from starloom.operators.scd import ACTION, DELIVERY, OLD_HASH
from starloom.plans.load import Load, load_once
from starloom.plans.runlog import Run, open_run
from starloom.plans.specs import SourceSpec
from starloom.sources.layouts import LAYOUTS
from starloom.sources.mart import Mart

PERSONS_IN_SERVICE = SourceSpec(
    "persons_in_service",
    query="""SELECT * FROM person_feed
             WHERE platform_id IN (SELECT platform_id FROM ref_platform WHERE in_service)""",
)


def load_person_type1(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the person dimension as SCD type 1, keeping no history. Returns the full dimension.

    Open rows whose hash has changed are overwritten, and keys without an open row are inserted.
    """
    return _load(Mart(spark, data_dir, mart_dir), run_time, scd_type=1).drop("history")


def load_person_type2(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the person dimension as SCD type 2, keeping one row per version. Returns the full dimension.

    A changed row is closed on the day before the new version was delivered, and the new version starts on the
    run date. If that would leave the old row valid for less than two days, it is overwritten instead.
    """
    return _load(Mart(spark, data_dir, mart_dir), run_time, scd_type=2).drop("history")


def load_person_type3(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the person dimension as SCD type 3, embedding history in each row.

    Changed rows, open or closed, are overwritten and the source row is appended to their history array. Returns
    the full dimension, with each history array reduced to its hashes.
    """
    return _with_history_hashes(
        _load(Mart(spark, data_dir, mart_dir), run_time, scd_type=3)
    )


def load_person_type4(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the person dimension as SCD type 4, keeping history in ``hist_person``.

    Changed rows that meet the minimum age are archived before they are overwritten. Returns the rows of both
    tables, with the table name in ``stored_in``.
    """
    mart = Mart(spark, data_dir, mart_dir)
    _load(mart, run_time, scd_type=4)
    current, archived = (
        mart.read(name).drop("history").selectExpr(f"'{name}' AS stored_in", "*")
        for name in (PERSON.name, PERSON.history_table)
    )
    return current.unionByName(archived, allowMissingColumns=True)


def load_person_type6(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load as SCD type 3, then insert a row for each key without an open row. Returns the dimension.

    This type overwrites rows before the close step, so it keeps no versions, and null-key rows are inserted
    twice. ``load_person_type6_versioned`` has neither limitation.
    """
    return _with_history_hashes(
        _load(Mart(spark, data_dir, mart_dir), run_time, scd_type=6)
    )


def load_person_type6_versioned(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the person dimension with both row versions and embedded history.

    Rows are closed as in SCD type 2, and each new version inherits the previous history array, so the open row
    contains a person's full history. Returns the dimension, with each history array reduced to its hashes.
    """
    return _with_history_hashes(
        _load(
            Mart(spark, data_dir, mart_dir), run_time, scd_type=6, keeps_versions=True
        )
    )


def resume_archive_load(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate an SCD type 4 load failing between the archive and target writes, then resume from persisted state.

    The open run is persisted in the mart, so calling this again recovers from a real failure at any point.
    Returns each archived person's archive row count before and after the load, and their current hash.
    """
    mart = Mart(spark, data_dir, mart_dir)
    target = replace(PERSON, scd_type=4)
    with open_run(mart, "resume_archive_load", run_time) as run:
        archive = mart.table_or_new(target.history_table)
        if mart.read_note(run.id, "archive") is None:
            mart.write_note(run.id, "archive", archive.folders)
        Load(mart, target, PERSON_FEED, run).archive()

        reopened_mart = Mart(spark, data_dir, mart.folder)
        Load(reopened_mart, target, PERSON_FEED, run).apply_and_log()
    archive_before = archive.read(reopened_mart.read_note(run.id, "archive"))
    archive_after = reopened_mart.read(target.history_table)
    snapshots = archive_before.selectExpr("person_id", "true AS earlier").union(
        archive_after.selectExpr("person_id", "false")
    )
    counts = snapshots.groupBy("person_id").agg(
        expr("count_if(earlier) AS rows_before"),
        expr("count_if(NOT earlier) AS rows_after"),
    )
    return lookup_join(
        counts,
        reopened_mart.read(target.name).selectExpr(
            "person_id", "data_hash AS current_hash"
        ),
        "person_id",
    )


def load_person_query_source(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the person dimension as SCD type 1 from a SQL query instead of a table.

    The query is defined in the source spec and filters to in-service platforms. Returns the written rows,
    including the previous id and hash of each overwritten row.
    """
    load_result = Load(
        Mart(spark, data_dir, mart_dir), PERSON, PERSONS_IN_SERVICE, Run(run_time)
    ).apply_and_log()
    return load_result.changes.selectExpr(
        f"{ACTION} AS change_kind",
        f"if({ACTION} = 'update', person_id, NULL) AS old_person_id",
        f"{OLD_HASH} AS old_hash",
        f"{DELIVERY} AS feed_id",
        "data_key",
        "data_hash",
        "full_name",
        "title",
        "platform_id",
        "load_time",
    )


def load_person_derived_keys(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load ``dim_person_derived`` as SCD type 1, computing keys and hashes from the flagged fields.

    Use this for sources with missing or unreliable keys and hashes. Derived keys never match source-provided
    keys, so the target is a separate, initially empty dimension. Returns that dimension.
    """
    mart = Mart(spark, data_dir, mart_dir)
    target = replace(PERSON, name="dim_person_derived", derives_digests=True)
    if not mart.has(target.name):
        mart.create(target.name, LAYOUTS[PERSON.name])
    load_once(mart, target, PERSON_FEED, run_time=run_time)
    return mart.read(target.name).drop("history")


def _load(
    mart: Mart, run_time: datetime, scd_type: int, keeps_versions: bool = False
) -> DataFrame:
    target = replace(PERSON, scd_type=scd_type, keeps_versions=keeps_versions)
    load_once(mart, target, PERSON_FEED, run_time=run_time)
    return mart.read(target.name)


def _with_history_hashes(persons: DataFrame) -> DataFrame:
    return persons.selectExpr(
        "* EXCEPT (history)", "history.data_hash AS history_hashes"
    )
