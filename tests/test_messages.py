"""Tests for message parsing, validation and serialization.

All payloads are synthetic, and many are intentionally invalid.
"""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    HUGE_KEY,
    START,
    make_raw_log_df,
    collect_sorted_rows,
    write_tables,
)
from vitrine.operators import messages
from vitrine.operators.messages import TOPIC_FIELDS, InvalidMessageError
from vitrine.plans.purchases import publish_histories
from vitrine.schemas import DEMOGRAPHIC, HISTORY, PREDICTION

DEMOGRAPHIC_JSON_FIELDS = '"age":34,"man":0,"woman":1'


def _is_integer(value, bits: int = 32) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def reference_parse(topic: str, payload: str | None) -> str | dict:
    """Parse a payload with Python's JSON parser and return its fields or the rejection reason."""
    if payload is None or not payload.strip(" \t\r\n"):
        return "empty"
    try:
        document = json.loads(payload, parse_constant=_reject_json_constant)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    if not _is_integer(document.get("uuid"), 64):
        return "bad_key"
    if document.get("products") is None:
        document["products"] = {}
    validators = {
        "uuid": lambda value: True,
        "token": lambda value: isinstance(value, str),
        "products": lambda value: isinstance(value, dict)
        and all(map(_is_integer, value.values())),
    }
    fields = {name: document.get(name) for name in TOPIC_FIELDS[topic]}
    is_valid = all(
        validators.get(name, _is_integer)(value) for name, value in fields.items()
    )
    return fields if is_valid else "bad_field"


def assert_matches_python_parser(spark, payloads: list[str | None]) -> None:
    cases = [
        (topic, seq, payload)
        for topic in TOPIC_FIELDS
        for seq, payload in enumerate(payloads)
    ]
    parsed = messages.parse_messages(
        make_raw_log_df(spark, cases), *TOPIC_FIELDS
    ).collect()
    assert len(parsed) == len(cases)
    for row in parsed:
        actual = row.reason or {name: row[name] for name in TOPIC_FIELDS[row.topic]}
        assert actual == reference_parse(row.topic, row.payload), (
            row.topic,
            row.payload,
        )


def test_edge_case_payloads_match_strict_parser(spark):
    valid_json = f'{{"uuid":1,{DEMOGRAPHIC_JSON_FIELDS},"value":1,"token":"t"}}'
    values = [
        *(
            "0",
            "-0",
            "01",
            "+1",
            "1.0",
            "1e2",
            "NaN",
            "Infinity",
            "true",
            "null",
            '"1"',
            "[1]",
        ),
        *(
            "{}",
            "[]",
            '""',
            '"#"',
            '"{\\"a\\":1}"',
            '{"a":1,"a":2}',
            '{"a":null}',
            '{"a":"1"}',
        ),
        *(
            '{"a":"x","a":2}',
            '{"a":2,"a":1.5}',
            '{"\\u0061":1,"a":2,"A":3,"":0,"茶器":-1}',
        ),
        *map(str, (2**31 - 1, 2**31, -(2**31), HUGE_KEY, 2**63 - 1, 2**63, -(2**63))),
    ]
    payloads = [
        None,
        "",
        " \t\r\n",
        " ",
        "null",
        "1",
        '"x"',
        "{}",
        "[]",
        f"[{valid_json}]",
    ]
    payloads += [
        valid_json + suffix
        for suffix in ("", " \n", "x", ",", "]", "}", valid_json, f",{valid_json}")
    ]
    payloads += [
        valid_json + '],"other":[1',
        valid_json[:-1],
        valid_json[:-1] + ",}",
        valid_json.replace('"', "'"),
    ]
    payloads += [
        valid_json.replace("uuid", "UUID"),
        valid_json.replace("uuid", "\\u0075uid"),
    ]
    payloads += [
        valid_json.replace(":", " :\n"),
        valid_json.replace('"t"', '"a\tb"'),
        "/* */" + valid_json,
    ]
    for name in ("uuid", "age", "products", "value", "token", "other"):
        payloads += [f'{valid_json[:-1]},"{name}":{value}}}' for value in values]
        payloads += [f'{{"{name}":{value},{valid_json[1:]}' for value in values]
    assert_matches_python_parser(spark, payloads)


def test_large_messages_are_parsed_without_truncation(spark):
    products = ",".join(f'"category {i}":{i}' for i in range(20_000))
    prefix = f'{{"uuid":1,"note":"{"\\n" * 50_000}","products":{{{products}'
    assert_matches_python_parser(
        spark, [prefix + "}}", prefix + ',"category 0":7}}', prefix]
    )


_FIELD_NAMES = st.sampled_from(
    ["uuid", "age", "man", "woman", "products", "value", "token", 'a":']
)
_SCALARS = (
    st.integers(-2, 2) | st.integers() | st.floats() | st.text('a1"\\:{# ', max_size=3)
)


def _json_objects(values: st.SearchStrategy) -> st.SearchStrategy:
    members = st.lists(
        st.tuples(_FIELD_NAMES.map(json.dumps), values).map(":".join), max_size=3
    )
    return members.map(lambda entries: "{" + ",".join(entries) + "}")


@st.composite
def _payloads(draw) -> str:
    extra_json = draw(
        _json_objects(
            st.recursive((_SCALARS | st.none()).map(json.dumps), _json_objects)
        )
    )
    payload = (
        f'{{"uuid":1,{DEMOGRAPHIC_JSON_FIELDS},"value":0,"token":"t",{extra_json[1:]}'
    )
    delete_index = draw(st.integers(0, 3 * len(payload)))
    return payload[:delete_index] + payload[delete_index + 1 :]


@settings(max_examples=8)
@given(st.lists(_payloads(), min_size=40, max_size=40))
def test_generated_payloads_match_strict_parser(spark, payloads):
    assert_matches_python_parser(spark, payloads)


def test_require_valid_reports_first_invalid_message(spark):
    log_df = make_raw_log_df(
        spark, [(HISTORY, 1, {"uuid": 1}), (HISTORY, 5, "{"), (HISTORY, 3, {"id": 1})]
    )
    with pytest.raises(
        InvalidMessageError, match=r"history message 3 is invalid \(bad_key\)"
    ):
        messages.require_valid(messages.parse_messages(log_df, HISTORY))
    assert (
        messages.require_valid(
            messages.parse_messages(log_df.filter("seq = 1"), HISTORY)
        ).count()
        == 1
    )


def test_non_integer_decisions_default_to_zero(spark):
    parseable = {"1": 1, "7": 7, '"+1"': 1, '"01"': 1, '"7"': 7, '"-1"': -1, '"0"': 0}
    unparseable = [
        "null",
        "true",
        "1.0",
        '"1.0"',
        '" 1"',
        '""',
        '"yes"',
        '"3000000000"',
        '"1\\n"',
    ]
    values = [*parseable, *unparseable]
    payloads = [f'{{"uuid":5,"value":{value},"token":3}}' for value in values] + [
        '{"uuid":"5"}'
    ]
    log_df = make_raw_log_df(
        spark, [(PREDICTION, seq, payload) for seq, payload in enumerate(payloads)]
    )
    assert collect_sorted_rows(messages.coerce_decisions(log_df)) == [
        (seq, 5, parseable.get(value, 0), value in unparseable, None)
        for seq, value in enumerate(values)
    ]


def test_missing_decision_token_serializes_as_null(spark):
    decision_df = spark.sql(
        f"SELECT {HUGE_KEY} AS uuid, 0 AS value, string(NULL) AS token"
    )
    (message,) = decision_df.select(messages.serialize_message(PREDICTION)).first()
    assert message == f'{{"uuid":{HUGE_KEY},"value":0,"token":null}}'


def test_filters_do_not_duplicate_json_parsing(spark):
    parsed_df = messages.parse_messages(
        make_raw_log_df(spark, [(DEMOGRAPHIC, 1, "{}")]), DEMOGRAPHIC
    )
    adults_df = messages.filter_valid_messages(parsed_df).filter(F.col("age") > 17)
    assert (
        adults_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 2
    )


def test_published_histories_round_trip_category_counts(spark, tmp_path):
    categories = [
        "cat1",
        "Cat1",
        "cat1 ",
        "",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "茶器",
    ]
    included_rows = [(HUGE_KEY, category, None) for category in categories] + [
        (1, "cat1", Decimal(0))
    ] * 2
    excluded_rows = [(1, "cat2", Decimal(-1)), (2, None, None), (None, "cat1", None)]
    purchases = [
        (purchase_id, *row, START, START)
        for purchase_id, row in enumerate(included_rows + excluded_rows)
    ]
    data_dir = write_tables(tmp_path, purchases=purchases * 2)
    published = collect_sorted_rows(
        publish_histories(spark, data_dir, str(tmp_path / "out"))
    )
    assert [(*row[:3], json.loads(row[3])) for row in published] == [
        (1, 1, 2, {"uuid": 1, "products": {"cat1": 2}}),
        (HUGE_KEY, 8, 8, {"uuid": HUGE_KEY, "products": dict.fromkeys(categories, 1)}),
    ]
    lines = collect_sorted_rows(spark.read.text(str(tmp_path / "out/histories")))
    assert lines == [row[3:] for row in published]
