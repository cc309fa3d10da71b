"""Multi-column digests for business keys and change hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    endswith,
    expr,
    length,
    lit,
    lower,
    sha2,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.text import quoted

# The last byte of a packed value is a tag that identifies the payload's encoding.
_HEX, _TEXT = b"\x00", b"\x01"


def digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of the columns as 64 hex digits.

    Values are length-prefixed and nulls use a distinct marker, so rows share a digest only if
    every column matches, even when values contain delimiters. -0.0 is normalized to 0.0.
    """
    string_exprs = [_text_sql(quoted(column)) for column in columns]
    length_prefixed = [
        expr(f"coalesce(concat(octet_length({text}), ':', {text}), '-')")
        for text in string_exprs
    ]
    return sha2(concat(*length_prefixed), 256)


def pack(text: Column) -> Column:
    """Losslessly encode any string as binary, halving the size of lowercase hex digests.

    The shuffle compression codec can't compress digests. Packing preserves equality but not sort order.
    """
    unhexed = unhex(text)
    tagged_text = concat(text.cast("binary"), lit(_TEXT))
    return when(lower(F.hex(unhexed)) == text, concat(unhexed, lit(_HEX))).otherwise(
        tagged_text
    )


def unpack(packed: Column) -> Column:
    """Decode the output of ``pack`` back to the original string."""
    payload = substring(packed, 1, length(packed) - 1)
    return when(endswith(packed, lit(_HEX)), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def recode_columns(
    schema: StructType,
    column_names: Sequence[str],
    recode: Callable[[Column], Column],
    table_alias: str | None = None,
) -> list[Column]:
    """Return all columns of ``schema``, applying ``pack`` or ``unpack`` to the named string columns.

    Matching fields in arrays of structs are recoded too. ``schema`` is always the unpacked schema.
    ``table_alias`` qualifies the columns when selecting from one side of a join.
    """
    selected_names = {name.lower() for name in column_names}

    def should_recode(field: StructField) -> bool:
        return field.name.lower() in selected_names and field.dataType == StringType()

    def recode_element(element: Column, element_type: StructType) -> Column:
        result = element
        for field in filter(should_recode, element_type):
            result = result.withField(quoted(field.name), recode(element[field.name]))
        return result

    def recode_field(field: StructField) -> Column:
        column = expr(
            f"{table_alias}.{quoted(field.name)}" if table_alias else quoted(field.name)
        )
        element_type = getattr(field.dataType, "elementType", None)
        if isinstance(element_type, StructType) and any(
            map(should_recode, element_type)
        ):
            return transform(
                column, lambda element: recode_element(element, element_type)
            ).alias(field.name)
        # Don't alias unchanged columns: each alias can double the constraints Spark infers when planning a join.
        return recode(column).alias(field.name) if should_recode(field) else column

    return list(map(recode_field, schema))


def _text_sql(column: str) -> str:
    text = f"CAST({column} AS STRING)"
    return f"if(typeof({column}) IN ('double', 'float') AND {text} = '-0.0', '0.0', {text})"
