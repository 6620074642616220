"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\r\x0b\x0c"  # ASCII white space
BROADCAST_BYTES = 64 << 20  # largest table that an operator asks Spark to broadcast


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are.

    Texts of ASCII only take Spark's faster ``lower``.
    """
    others = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(others)


def small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table``, marked for broadcast if its rows are proven to take little memory.

    ``row_bytes`` is the most that a row takes besides its texts, whose real lengths are added. A larger table is
    left to Spark, which then shuffles both sides. Measuring runs ``table``, so pass a stored one.
    """
    texts = sum((F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in table.dtypes if kind == "string"), F.lit(row_bytes).cast("long"))
    return F.broadcast(table) if (table.agg(F.sum(texts)).first()[0] or 0) <= BROADCAST_BYTES else table


def set_aside(table: DataFrame, used: list[str]) -> DataFrame:
    """``table`` with the columns ``used`` and all others in one, ``others``, so that none clashes with columns made later."""
    others = [F.col(f"`{c}`") for c in table.columns if c not in used]
    return table.select(*used, F.struct(*(others or [F.lit(None).cast("int").alias("none")])).alias("others"))


def taken_back(columns: list[str], used: list[str]) -> list[Column]:
    """The given ``columns`` of a table that was ``set_aside``."""
    return [F.col(c) if c in used else F.col(f"others.`{c}`").alias(c) for c in columns]


def schema_with(table: DataFrame, fields: str) -> T.StructType:
    """The schema of ``table`` followed by ``fields``, written as in SQL."""
    return T.StructType(table.schema.fields + T.StructType.fromDDL(fields).fields)
