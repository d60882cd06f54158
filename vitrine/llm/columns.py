"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this, an expression referenced in a lambda is re-evaluated for each array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def transform_windows(
    items: Column, length: Column | int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each sliding window of ``length`` items (0-based start)."""

    def map_windows(array: Column) -> Column:
        slots = F.array_repeat(F.lit(0), F.size(array) - length + 1)
        return F.transform(
            slots, lambda _, start: func(F.slice(array, start + 1, length), start)
        )

    return let(items, map_windows)


def span(start: Column, end: Column) -> Column:
    """Build a 0-based word span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge adjacent or overlapping ones. Spans must not be strictly nested."""

    def merge(ordered: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end"] < right["start"], F.lit(True))

        starts = F.filter(
            ordered, lambda current, i: has_gap(F.get(ordered, i - 1), current)
        )
        ends = F.filter(
            ordered, lambda current, i: has_gap(current, F.get(ordered, i + 1))
        )
        return F.zip_with(
            starts, ends, lambda first, last: span(first["start"], last["end"])
        )

    return let(F.sort_array(spans), merge)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key for matching results back to their source rows.

    The key is never null and distinguishes different texts that share an id.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def keyed_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema with the ``key`` field of ``df`` (any id type) followed by ``fields_ddl``."""
    return StructType([df.schema["key"], *StructType.fromDDL(fields_ddl)])
