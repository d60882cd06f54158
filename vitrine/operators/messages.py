"""Parsing, validation and serialization of the three JSON message types.

A message is valid if it is exactly one strict JSON object whose required fields have the correct
types. Unknown fields are ignored, and duplicate keys resolve to the last occurrence.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.strict_json import (
    as_integer,
    as_integer_map,
    as_string,
    let,
    parse_raw_fields,
    parse_typed_fields,
)
from vitrine.schemas import DEMOGRAPHIC, DEMOGRAPHIC_FEATURES, HISTORY, PREDICTION

TOPIC_FIELDS = {
    DEMOGRAPHIC: ("uuid", *DEMOGRAPHIC_FEATURES),
    HISTORY: ("uuid", "products"),
    PREDICTION: ("uuid", "value", "token"),
}

_FIELD_TYPES = {
    "uuid": "bigint",
    **dict.fromkeys(DEMOGRAPHIC_FEATURES, "int"),
    "products": "map<string, int>",
    "value": "int",
    "token": "string",
}


class InvalidMessageError(ValueError):
    """Raised when a strict load encounters invalid messages."""

    def __init__(
        self, topic: str, seq: int, reason: str, invalid_count: int, total_count: int
    ):
        super().__init__(
            f"{topic} message {seq} is invalid ({reason}), the first of {invalid_count} among {total_count}"
        )
        self.seq = seq
        self.invalid = invalid_count
        self.messages = total_count


def _get_field_types(topics: Sequence[str]) -> dict[str, str]:
    return {
        name: _FIELD_TYPES[name] for topic in topics for name in TOPIC_FIELDS[topic]
    }


def message_schema(*topics: str, seq_type: str = "bigint") -> str:
    """Return the DDL schema of the ``filter_valid_messages`` output for the given topics."""
    fields_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _get_field_types(topics).items()
    )
    return f"seq {seq_type}, arrived_at timestamp_ntz, topic string, {fields_ddl}"


def _typed_field_sql(name: str) -> str:
    """Build SQL to read a field from the ``typed`` struct; null if invalid or needing a reparse."""
    field = f"typed.{name}"
    if name == "token":
        return f"if(schema_of_variant({field}) = 'STRING', string({field}), NULL)"
    if name == "products":
        has_duplicate_keys = f"size(array_distinct(map_keys({field}))) < size({field})"
        return f"if({has_duplicate_keys}, NULL, coalesce({field}, map()))"
    return field


def _text_field_sql(name: str) -> str:
    """Build SQL to parse a field from the ``texts`` struct; null if invalid."""
    raw_field = f"texts.{name}"
    if name == "token":
        return as_string(raw_field)
    if name == "products":
        return f"if({raw_field} IS NULL, map(), {as_integer_map(raw_field)})"
    return as_integer(raw_field, _FIELD_TYPES[name])


def _parse_message_sql(topic: str, field_types: Mapping[str, str]) -> str:
    """Build SQL for a struct of the rejection ``reason`` (null if valid) and parsed ``record``.

    Nearly every message is accepted on the fast path, a single typed parse. Only the rest are
    reparsed as text, to identify the error or resolve duplicate keys.
    """
    topic_fields = TOPIC_FIELDS[topic]

    def build_record_sql(field_sql: Callable[[str], str]) -> str:
        field_exprs = (
            f"cast({field_sql(name) if name in topic_fields else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in field_types.items()
        )
        return f"struct({', '.join(field_exprs)})"

    # Parse the token as a variant, since a string type would also accept JSON numbers.
    schema = {
        name: "variant" if name == "token" else _FIELD_TYPES[name]
        for name in topic_fields
    }
    typed_record = let(
        "typed",
        parse_typed_fields("payload", schema),
        build_record_sql(_typed_field_sql),
    )
    is_complete = " AND ".join(f"record.{name} IS NOT NULL" for name in topic_fields)
    if "products" in topic_fields:
        is_complete += " AND forall(map_values(record.products), n -> n IS NOT NULL)"

    reason = rf"""CASE
        WHEN payload IS NULL OR payload RLIKE r'\A[ \t\r\n]*+\z' THEN 'empty'
        WHEN texts IS NULL THEN 'malformed'
        WHEN record.uuid IS NULL THEN 'bad_key'
        WHEN NOT ({is_complete}) THEN 'bad_field'
    END"""
    validated = let(
        "record",
        build_record_sql(_text_field_sql),
        f"({reason} AS reason, record AS record)",
    )
    fallback = let("texts", parse_raw_fields("payload", topic_fields), validated)
    return let(
        "record",
        typed_record,
        f"if({is_complete}, (NULL AS reason, record AS record), {fallback})",
    )


def parse_messages(log: DataFrame, *topics: str) -> DataFrame:
    """Add typed fields and a ``reason`` (null if valid) to a raw log or stream of these topics."""
    field_types = _get_field_types(topics)
    topic_cases = " ".join(
        f"WHEN '{topic}' THEN {_parse_message_sql(topic, field_types)}"
        for topic in topics
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing expression.
    parsed = log.selectExpr("*", f"inline(array(CASE topic {topic_cases} END))")
    return parsed.selectExpr(*log.columns, "reason", "record.*")


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the payload of valid messages, which halves the stored size of a parsed log."""
    return parsed.withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the valid messages of a parsed log, without their raw payload."""
    return parsed.filter("reason IS NULL").drop("reason", "payload")


def filter_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages of a parsed log in the quarantine schema."""
    return parsed.filter("reason IS NOT NULL").select(
        "topic", "seq", "reason", "payload"
    )


def require_valid(parsed: DataFrame) -> DataFrame:
    """Return the messages of a parsed log, raising ``InvalidMessageError`` if any is invalid."""
    total_count, invalid_count, first_error = parsed.selectExpr(
        "count(*)",
        "count(reason)",
        "min((seq, topic, reason)) FILTER (WHERE reason IS NOT NULL)",
    ).first()
    if invalid_count:
        raise InvalidMessageError(
            first_error.topic,
            first_error.seq,
            first_error.reason,
            invalid_count,
            total_count,
        )
    return filter_valid_messages(parsed)


def with_product_totals(df: DataFrame) -> DataFrame:
    """Replace ``products`` with its number of categories and total purchase count."""
    return df.selectExpr(
        "* EXCEPT (products)",
        "array_size(map_keys(products)) AS n_categories",
        "aggregate(map_values(products), 0L, (total, n) -> total + n) AS n_purchases",
    )


def coerce_decisions(log: DataFrame) -> DataFrame:
    """Parse prediction messages leniently: accept quoted integers and default bad values to 0."""
    value = as_integer(f"coalesce({as_string('texts.value')}, texts.value)")
    record = f"({_text_field_sql('uuid')} AS uuid, {value} AS value, {_text_field_sql('token')} AS token)"
    message = let(
        "texts", parse_raw_fields("payload", TOPIC_FIELDS[PREDICTION]), record
    )
    parsed = log.selectExpr("seq", f"inline(array({message}))").filter(
        "uuid IS NOT NULL"
    )
    return parsed.selectExpr(
        "seq",
        "uuid",
        "coalesce(value, 0) AS value",
        "value IS NULL AS defaulted",
        "token",
    )


def serialize_message(topic: str) -> Column:
    """Serialize the columns matching the topic's field names as compact JSON."""
    return F.to_json(F.struct(*TOPIC_FIELDS[topic]), {"ignoreNullFields": "false"})
