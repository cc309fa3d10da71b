"""End-to-end deployment jobs, from registration through loading the targets."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from starloom.execution import run_concurrently, create_local_dataframe
from starloom.functions.documents import as_json
from starloom.jobs.deployment.tables import (
    SNAPSHOT_SOURCES,
    create_tables,
    refresh_calendar,
    refresh_snapshot,
)
from starloom.jobs.model import (
    CONTACT,
    CONTACT_FEED,
    CONTROL_FIELDS,
    CRM_FEED,
    LOAD_GROUPS,
    PERSON,
    PERSON_FEED,
    RUN_TIME,
)
from starloom.plans.evolution import add_field
from starloom.plans.load import load_once
from starloom.plans.registry import (
    apply_source_requests,
    apply_target_requests,
    register,
)
from starloom.plans.runlog import Run
from starloom.plans.runner import DEBUG, WORK, Runner
from starloom.sources.layouts import STRING, columns
from starloom.sources.mart import Mart


def populate_empty_mart(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Create a mart, register the person and contact loads, and run them for the first time.

    Each load group gets a dry run first, and any failure aborts the job. Returns control totals per
    target and platform for reconciliation against the sources.
    """
    mart = Mart(spark, data_dir, mart_dir)
    create_tables(mart)
    register(mart, (PERSON, PERSON_FEED), (CONTACT, CONTACT_FEED))
    runner = Runner(mart, Run(run_time))
    for group in LOAD_GROUPS:
        if runner.run_group(group, DEBUG).isEmpty():
            raise RuntimeError(f"the dry run of {group} finds nothing to load")
        if failure := runner.run_group(group, WORK).filter("NOT succeeded").first():
            raise RuntimeError(
                f"{failure.target_data} could not be populated: {failure.message}"
            )
    return _compute_table_totals(mart, PERSON.name, "score").union(
        _compute_table_totals(mart, CONTACT.name, "relationship_score")
    )


def deploy_register_and_load(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply all pending registrations, run this mart's load groups, and return the union of their target tables.

    ``target_data`` identifies each row's table; columns missing from that table are null. Embedded history
    is serialized as JSON. Failed loads are recorded in the run log and leave their target unchanged. Other
    load groups in the registry belong to other marts, whose tables aren't available here.
    """
    mart = Mart(spark, data_dir, mart_dir)
    apply_target_requests(mart, mart.read("ctrl_request"))
    apply_source_requests(mart, mart.read("ctrl_request"))
    runner = Runner(mart, Run(run_time))
    runner.execute(runner.loads(*LOAD_GROUPS))
    target_dfs = [
        mart.read(name).withColumn("target_data", lit(name))
        for name in runner.target_tables(LOAD_GROUPS)
    ]
    empty_df = create_local_dataframe(spark, [], columns(target_data=STRING))
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), target_dfs, empty_df
    )
    return (
        union_df.withColumn("history", as_json("history"))
        if "history" in union_df.columns
        else union_df
    )


def publish_mart_tables(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    database: str | None = None,
) -> DataFrame:
    """Publish the five star schema tables to the session catalog, then load both targets as SCD type 1.

    The tables are exposed as SQL views in ``database`` (default: the current one). Each load atomically points
    the view at its result. Returns summary metrics for each view ``before`` and ``after`` the loads.
    """
    mart = Mart(spark, data_dir, mart_dir)
    loads = ((PERSON, PERSON_FEED), (CONTACT, CONTACT_FEED))
    target_tables = [mart.table(target.name) for target, _ in loads]
    run_concurrently(
        spark,
        partial(refresh_calendar, mart),
        *(partial(refresh_snapshot, mart, name) for name in SNAPSHOT_SOURCES),
        *(table.compact for table in target_tables if not table.is_stored),
    )
    views = {
        name: mart.publish(name, database)
        for name in (PERSON.name, CONTACT.name, *SNAPSHOT_SOURCES, "dim_date")
    }
    before_dfs = [
        _summarize_stage(spark.table(view), "before", name)
        for name, view in views.items()
    ]
    for target, source in loads:
        load_once(mart, target, source, run_time=run_time)
    after_dfs = [
        _summarize_stage(spark.table(view), "after", name)
        for name, view in views.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), before_dfs + after_dfs
    )


def add_target_field(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Add and backfill ``employer_name`` on the live person dimension, an SCD type 4 target loaded from the CRM.

    Returns the rows of the dimension and its history table. ``stored_in`` identifies the table, and ``old_id``
    is null for rows inserted by this call.
    """
    mart = Mart(spark, data_dir, mart_dir)
    target = replace(PERSON, scd_type=4, data_fields=CONTROL_FIELDS, meta_fields=())
    source = replace(
        CRM_FEED, query="SELECT * FROM crm_feed WHERE trim(member_ref) != ''"
    )
    last_id = mart.table(target.name).last_id(mart.table_or_new(target.history_table))
    register(mart, (target, source))
    add_field(mart, target, source, "employer_name", STRING, run_time)
    output_cols = (
        "data_key",
        "data_hash",
        "title",
        "employer_name",
        "load_time",
        "valid_from",
        "valid_to",
    )
    old_id_expr = f"if(person_id <= {last_id}, person_id, NULL) AS old_id"
    current_df, history_df = (
        mart.read(name).selectExpr(
            f"'{name}' AS stored_in", "person_id", old_id_expr, *output_cols
        )
        for name in (target.name, target.history_table)
    )
    return current_df.union(history_df)


def _summarize_stage(df: DataFrame, stage: str, table_name: str) -> DataFrame:
    summary_exprs = [
        f"'{stage}' AS stage",
        f"'{table_name}' AS table_name",
        "count(*) AS row_count",
    ]
    if table_name in (PERSON.name, CONTACT.name):
        summary_exprs += [
            "count_if(valid_to IS NULL) AS open_rows",
            "count(DISTINCT data_hash) AS hashes",
            "max(load_time) AS last_load_time",
            f"'{','.join(sorted(df.columns))}' AS column_names",
        ]
    return df.selectExpr(*summary_exprs)


def _compute_table_totals(mart: Mart, table_name: str, score_col: str) -> DataFrame:
    table = mart.table(table_name)
    by_platform = table.read().groupBy(
        lit(table_name).alias("table_name"), "platform_id"
    )
    return by_platform.agg(
        count("*").alias("row_count"),
        count_if(isnull("data_key")).alias("null_key_rows"),
        count_distinct(table.layout.identity).alias("ids"),
        F.sum(score_col).alias("score_sum"),
        F.max("load_time").alias("last_load_time"),
    )
