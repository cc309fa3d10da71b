"""Rebuild history from missed loads and late-arriving records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    isnotnull,
    lit,
    to_date,
    zeroifnull,
)

from starloom.execution import run_concurrently
from starloom.functions.dates import timestamp_sql
from starloom.jobs.model import (
    CONTACT,
    CONTACT_FEED,
    CONTROL,
    PERSON,
    PERSON_FEED,
    PERSON_ROLES,
    RUN_TIME,
)
from starloom.operators import chains, splice
from starloom.operators.dedup import get_latest_records
from starloom.operators.identity import with_defaults, with_ids
from starloom.operators.joins import lookup_join
from starloom.operators.replay import ChangeReplay, extract_hash_changes
from starloom.operators.scd import DELIVERY
from starloom.plans.mapping import map_source
from starloom.plans.writes import update_rows
from starloom.sources.arrivals import ArrivalLog
from starloom.sources.layouts import ID, LAYOUTS, STRING
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory, materialize, new_folder
from starloom.sources.tables import Table

# Summary columns that distinguish person versions in job output.
VERSION_COLUMNS = (
    "person_id",
    "data_key",
    "data_hash",
    "full_name",
    "title",
    "organization_id",
    "load_time",
    "valid_from",
    "valid_to",
)

_REPLAYED_THROUGH = "replayed through"
_CHECKED_ARRIVAL = "checked arrival"
_SPLICED = "spliced pieces"


def backfill_contact_versions(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build a new fact table, ``fact_contact_versions``, with a version for each day on which a hash changed.

    Unlike a regular load, this dates versions by delivery date instead of run date and leaves no gaps.
    """
    mart = Mart(spark, data_dir, mart_dir)
    layout = LAYOUTS[CONTACT.name].with_columns(version_no=ID, feed_id=ID)
    states = (
        map_source(mart.read(CONTACT_FEED.name), CONTACT_FEED, CONTACT, layout.schema)
        .dropna(subset=["data_key", "data_hash", "load_time"])
        .withColumnRenamed(DELIVERY, "feed_id")
        .withColumn("day", to_date("load_time"))
    )
    versions = chains.build_versions_from_states(
        states, "data_key", "day", ["load_time", "feed_id"]
    )
    rows = with_defaults(
        with_ids(versions, layout.identity, 0, ["feed_id"]), layout, run_time
    )
    written_rows = mart.create("fact_contact_versions", layout, rows).read()
    content_columns = (
        "feed_id",
        "data_hash",
        "person_id",
        "contact_id",
        "relationship_score",
    )
    return written_rows.select(
        "data_key", "version_no", "valid_from", "valid_to", *content_columns
    )


def replay_person_days(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    through: date | None = None,
) -> DataFrame:
    """Replay missed runs, equivalent to one SCD type 2 load per delivery day. Returns the dimension.

    The last applied day is checkpointed with the dimension, and later calls resume from it. ``through`` is an
    inclusive end date for processing a large backlog in batches. No day is applied twice, so late rows for an
    already replayed day are written to ``unreplayed_persons``; apply them with ``splice_late_person_changes``
    or a regular load.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.table(PERSON.name)
    load_date = to_date("load_time")
    _store_late_arrivals(mart, persons.marks.get(_REPLAYED_THROUGH))
    source_rows = map_source(
        mart.read(PERSON_FEED.name), PERSON_FEED, PERSON, persons.layout.schema
    ).filter(load_date.isNotNull())
    if _REPLAYED_THROUGH in persons.marks:
        source_rows = source_rows.filter(load_date > persons.marks[_REPLAYED_THROUGH])
    if through:
        source_rows = source_rows.filter(load_date <= through)
    latest_per_day = get_latest_records(
        source_rows, CONTROL.key, CONTROL.time, DELIVERY, period=load_date
    )
    with ScratchDirectory(spark) as scratch:
        changes, (last_day,), last_id = run_concurrently(
            spark,
            lambda: scratch.store(extract_hash_changes(latest_per_day, CONTROL)),
            source_rows.agg(F.max(load_date).cast("string")).first,
            persons.last_id,
        )
        if last_day:
            part = persons.part(
                persons.partitions_of(changes.select(CONTROL.key), open_only=True)
            )
            merged = ChangeReplay(changes, CONTROL).as_versions(part.rows)
            inserted = merged.new_rows(persons.layout, run_time, last_id)
            persons.overwrite(
                merged.stored,
                inserted,
                marks={_REPLAYED_THROUGH: last_day},
                keeping=part.rest,
            )
    return persons.read().select(*VERSION_COLUMNS)


def splice_late_person_changes(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Split person versions at late-arriving changes and repoint facts to the segment valid on their date.

    A late record on a day that no version covers becomes a new version. Only records that match overlapping
    versions cannot be applied; they are listed in ``unspliced_persons`` until ``repair_version_chains`` has run.

    Returns each segment with the version it was ``split_from`` (null in a gap), the ``origin`` of its content
    and its number of fact references. Reruns find nothing to splice. If a run is interrupted after writing
    the dimension, the next run only repoints the facts.
    """
    mart = Mart(spark, data_dir, mart_dir)
    persons = mart.table(PERSON.name)
    facts = mart.table(CONTACT.name)
    if persons.marks.get(_SPLICED) in (None, facts.marks.get(_SPLICED)):
        _split_person_versions(mart, persons, run_time)
    segments = spark.read.parquet(persons.marks[_SPLICED])
    fact_keys = facts.read().select(
        "person_contact_id", *PERSON_ROLES, "business_run_date", "data_key", "valid_to"
    )
    repointed_facts = splice.repoint_facts(
        fact_keys, segments, "person_id", PERSON_ROLES, "business_run_date"
    )
    update_rows(
        facts, repointed_facts, PERSON_ROLES, {_SPLICED: persons.marks[_SPLICED]}
    )

    reference_counts = (
        facts.read()
        .select(explode(array(*PERSON_ROLES)).alias("person_id"))
        .groupBy("person_id")
        .count()
    )
    report = lookup_join(segments, reference_counts, "person_id").withColumn(
        "fact_mentions", zeroifnull("count")
    )
    return report.select(*VERSION_COLUMNS, splice.HOST, splice.ORIGIN, "fact_mentions")


def _store_late_arrivals(mart: Mart, replayed_through: str | None) -> None:
    """Store rows from new files that belong to already replayed days, excluding duplicates of earlier rows."""
    feed = PERSON_FEED.name
    arrivals = ArrivalLog(mart)
    unreplayed_table = mart.own_table(
        "unreplayed_persons", LAYOUTS[feed].with_columns(reason=STRING)
    )
    last_checked = unreplayed_table.marks.get(_CHECKED_ARRIVAL, 0)
    latest_arrival = arrivals.look([feed])
    if not replayed_through:
        unreplayed_table.set_marks({_CHECKED_ARRIVAL: latest_arrival})
    elif last_checked < latest_arrival:
        with ScratchDirectory(mart.spark) as scratch:
            late_rows = arrivals.rows(
                feed, last_checked, latest_arrival, scratch
            ).filter(to_date("load_time") <= replayed_through)
            seen_ids = (
                arrivals.rows(feed, 0, last_checked, scratch)
                .select("feed_id")
                .distinct()
            )
            unseen_rows = lookup_join(
                late_rows.distinct(), seen_ids, "feed_id", "left_anti"
            )
            unreplayed_table.append(
                unseen_rows.withColumn("reason", lit("day_already_replayed")),
                {_CHECKED_ARRIVAL: latest_arrival},
            )


def _split_person_versions(mart: Mart, persons: Table, run_time: datetime) -> None:
    """Replace split versions with their segments, and record the segments' path for repointing the facts."""
    versions = persons.read()
    archive = mart.table_or_new(PERSON.history_table).read()
    source_rows = map_source(
        mart.read(PERSON_FEED.name), PERSON_FEED, PERSON, persons.layout.schema
    )
    segments_dir = new_folder(persons.data_folder, "pieces")
    with ScratchDirectory(mart.spark) as scratch:
        late_rows = scratch.store(
            splice.find_late_deliveries(source_rows, versions, archive, "person_id")
        )
        rejected_rows = late_rows.filter(isnotnull(splice.OBSTACLE)).drop(
            splice.HOST, splice.GAP_END
        )
        segments, last_id, _ = run_concurrently(
            mart.spark,
            lambda: scratch.store(
                splice.split_versions(late_rows, versions, archive, "person_id")
            ),
            persons.last_id,
            lambda: mart.save(
                "unspliced_persons",
                rejected_rows.withColumnRenamed(DELIVERY, "feed_id"),
            ),
        )
        gap_versions = with_defaults(
            splice.fill_gaps(late_rows), persons.layout, run_time
        )
        new_versions = segments.filter("person_id IS NULL").unionByName(gap_versions)
        new_versions = with_ids(
            new_versions, "person_id", last_id, ["data_key", splice.HOST, "valid_from"]
        )
        new_versions = new_versions.withColumns(
            {"created_at": expr(timestamp_sql(run_time)), "history": lit(None)}
        )
        segments = materialize(
            segments.filter("person_id IS NOT NULL").unionByName(new_versions),
            segments_dir,
        )
    if partitions := persons.partitions_of(segments.select("data_key")):
        part = persons.part(partitions)
        unsplit_versions = lookup_join(
            part.rows, segments.select("person_id"), "person_id", "left_anti"
        )
        persons.overwrite(
            unsplit_versions,
            segments,
            marks={_SPLICED: segments_dir},
            keeping=part.rest,
        )
    else:
        persons.set_marks({_SPLICED: segments_dir})
