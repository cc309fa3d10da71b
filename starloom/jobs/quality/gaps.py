"""Infer late-arriving dimension members, and impute missing internal-contact flags and scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, lit, to_date

from starloom.jobs.model import (
    CONTACT,
    CONTACT_FEED,
    HAS_SCORE,
    PERSON,
    PERSON_ROLES,
    RUN_TIME,
)
from starloom.operators.identity import with_defaults
from starloom.operators.imputation import CategoricalFeature, fit_and_predict
from starloom.operators.joins import lookup_join
from starloom.sources.mart import Mart
from starloom.sources.scratch import materialize

# Platform ids are bucketed modulo this value. Platforms share a coefficient only if their buckets collide.
_PLATFORM_LEVELS = 64
# Activity dates in the future or over ten years old (such as the sentinel 1970-01-01) are treated as unknown.
_IDLE_DAYS = "datediff(coalesce(to_date(load_time), business_run_date), to_date(last_activity_time))"
_ACTIVITY_FEATURES = {
    "idle": CategoricalFeature(
        f"if({_IDLE_DAYS} BETWEEN 0 AND 3650, 2 * log2(1 + {_IDLE_DAYS}), NULL)", 24
    ),
    "platform": CategoricalFeature(
        f"pmod(platform_id, {_PLATFORM_LEVELS})", _PLATFORM_LEVELS
    ),
}


def infer_missing_persons(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert an inferred member for each person in the contact fact or feed who is missing from the dimension.

    An inferred member is valid from its earliest reference. Returns the new members with their reference counts.
    """
    mart = Mart(spark, data_dir, mart_dir)
    person_table = mart.table(PERSON.name)
    feed = (
        mart.read(CONTACT_FEED.name)
        .select("feed_id", *PERSON_ROLES, "load_time")
        .distinct()
    )
    ref_columns = (explode(array(*PERSON_ROLES)).alias("person_id"), "load_time")
    fact_refs = mart.read(CONTACT.name).select(*ref_columns, lit(True).alias("stored"))
    all_refs = fact_refs.union(feed.select(*ref_columns, lit(False))).filter(
        "person_id IS NOT NULL"
    )
    ref_counts = all_refs.groupBy("person_id").agg(
        expr("count_if(stored) AS fact_mentions"),
        expr("count_if(NOT stored) AS feed_mentions"),
        F.min("load_time").alias("first_seen"),
    )
    missing_persons = lookup_join(
        ref_counts, person_table.read().select("person_id"), "person_id", "left_anti"
    )
    valid_from = coalesce(to_date("first_seen"), lit(run_time.date()))
    missing_persons = materialize(missing_persons.withColumn("valid_from", valid_from))
    person_table.append(with_defaults(missing_persons, person_table.layout, run_time))
    return missing_persons


def learn_internal_contact(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Predict whether two persons are colleagues from their employers, score, activity and platform.

    Returns a prediction for every fact row; ``filled_flag`` is imputed only where ``internal_contact`` is null.
    """
    mart = Mart(spark, data_dir, mart_dir)
    employers = mart.read(PERSON.name).select("person_id", "organization_id")
    facts = _with_holdout_split(mart.read(CONTACT.name), "internal_contact IS NOT NULL")
    facts = lookup_join(
        facts, employers.toDF("person_id", "person_employer"), "person_id"
    )
    facts = lookup_join(
        facts, employers.toDF("contact_id", "contact_employer"), "contact_id"
    )
    features = {
        **_ACTIVITY_FEATURES,
        "same_employer": CategoricalFeature("person_employer = contact_employer", 2),
        "score": CategoricalFeature(
            f"if({HAS_SCORE}, least(relationship_score * 20, 19), NULL)", 20
        ),
    }
    probability = fit_and_predict(
        facts, expr("if(split = 'train', internal_contact, NULL)"), features, "binomial"
    )
    return facts.withColumn("probability", probability).selectExpr(
        "person_contact_id",
        "split",
        "probability",
        "probability >= 0.5 AS predicted",
        "coalesce(internal_contact, predicted) AS filled_flag",
    )


def learn_relationship_score(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Impute missing or out-of-range scores from activity, platform and the ``internal_contact`` flag.

    Returns a prediction for every fact row; ``filled_score`` is imputed only where there is no valid score.
    """
    facts = _with_holdout_split(
        Mart(spark, data_dir, mart_dir).read(CONTACT.name), HAS_SCORE
    )
    features = {
        **_ACTIVITY_FEATURES,
        "colleagues": CategoricalFeature("internal_contact", 2),
    }
    predicted_score = fit_and_predict(
        facts,
        expr("if(split = 'train', relationship_score, NULL)"),
        features,
        "gaussian",
    )
    return facts.withColumn("predicted_score", predicted_score).selectExpr(
        "person_contact_id",
        "split",
        "predicted_score",
        "if(split = 'unlabelled', predicted_score, relationship_score) AS filled_score",
    )


def _with_holdout_split(facts: DataFrame, is_labelled: str) -> DataFrame:
    """Add a ``split`` column, holding out labelled rows whose id is divisible by 5 for model evaluation."""
    return facts.withColumn(
        "split",
        expr(
            f"if({is_labelled}, if(person_contact_id % 5 = 0, 'test', 'train'), 'unlabelled')"
        ),
    )
