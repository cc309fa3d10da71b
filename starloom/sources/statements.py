"""Run a SELECT query against DataFrames bound to its table names, using Spark's parser to find table references."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import quoted


class _ParsedIdentifier(NamedTuple):
    """A table or column identifier at offsets ``start`` to ``end`` (exclusive) of the query text."""

    start: int
    end: int
    is_table: bool
    parts: tuple[str, ...]

    def dotted(self, length: int | None = None) -> str:
        return ".".join(self.parts[:length]).lower()


def extract_table_names(spark: SparkSession, query: str) -> set[str]:
    """Return the lowercase table names that a SELECT reads. Any other statement raises a ``ParseException``."""
    return {ident.dotted() for ident in _names(spark, query) if ident.is_table}


def run_select(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SELECT against the named DataFrames in ``tables`` without modifying the catalog.

    The DataFrames are bound as common table expressions (CTEs). CTE names cannot be qualified, so each table is
    aliased to its unqualified name, which column references also use, unless another table shares that name.
    """
    identifiers = sorted(set(_names(spark, query)), reverse=True)
    base_names = [
        table.rpartition(".")[2]
        for table in {ident.dotted() for ident in identifiers if ident.is_table}
    ]
    aliases = {
        table: (
            base if base_names.count(base := table.rpartition(".")[2]) == 1 else table
        )
        for table in tables
    }
    for ident in identifiers:
        # Column references may also use the fully qualified table name.
        lengths = [len(ident.parts)] if ident.is_table else range(2, len(ident.parts))
        if length := next(
            (length for length in lengths if ident.dotted(length) in tables), None
        ):
            suffix = (
                part if part == "*" else quoted(part) for part in ident.parts[length:]
            )
            query = (
                query[: ident.start]
                + ".".join([quoted(aliases[ident.dotted(length)]), *suffix])
                + query[ident.end :]
            )
    select = f"SELECT * FROM (\n{_strip_trailing_semicolons(query)}\n)"
    if not tables:
        return spark.sql(select)
    params = {f"table{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(aliases[table])} AS (SELECT * FROM {{{param}}})"
        for table, param in zip(tables, params)
    )
    return spark.sql(
        f"WITH {ctes} " + select.replace("{", "{{").replace("}", "}}"), **params
    )


def _strip_trailing_semicolons(query: str) -> str:
    return query.rstrip().rstrip(";")


def _names(spark: SparkSession, query: str) -> Iterator[_ParsedIdentifier]:
    """Yield the table and column identifiers in the parsed plan, including subqueries.

    Calls the JVM parser directly because PySpark does not expose it.
    """
    plans = [
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseQuery(_strip_trailing_semicolons(query))
    ]
    expressions = []
    while plans:
        plan = plans.pop()
        plans += [
            *_scala_seq_to_list(plan.children()),
            *_scala_seq_to_list(plan.innerChildren()),
        ]
        expressions += _scala_seq_to_list(plan.expressions())
        if plan.nodeName() == "UnresolvedRelation":
            yield from _locate_identifier(
                plan, True, _scala_seq_to_list(plan.multipartIdentifier())
            )
    while expressions:
        expression = expressions.pop()
        expressions += _scala_seq_to_list(expression.children())
        node_type = expression.nodeName()
        if node_type == "UnresolvedAttribute":
            yield from _locate_identifier(
                expression, False, _scala_seq_to_list(expression.nameParts())
            )
        elif node_type == "UnresolvedStar" and expression.target().isDefined():
            yield from _locate_identifier(
                expression, False, [*_scala_seq_to_list(expression.target().get()), "*"]
            )


def _locate_identifier(
    node: JavaObject, is_table: bool, parts: list[str]
) -> Iterator[_ParsedIdentifier]:
    origin = node.origin()
    if origin.startIndex().isDefined():
        yield _ParsedIdentifier(
            origin.startIndex().get(),
            origin.stopIndex().get() + 1,
            is_table,
            tuple(parts),
        )


def _scala_seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
