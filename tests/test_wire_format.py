"""Tests for wire format encoding and decoding. All messages are synthetic, and many are intentionally malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tests.made_up import item, message, table, encode_record
from tillstream.functions.wire import (
    is_json_object,
    message_text,
    strip_escapes,
    wire_decode,
    wire_encode,
)
from tillstream.operators.layers import to_silver, serialize_records
from tillstream.operators.message_checks import detect_schema_drift
from tillstream.schemas import ITEMS, MESSAGE_SCHEMA, STORED_ITEMS_SCHEMA

ALL_NULL = (None,) * 7
JSON_LIKE_TEXT = st.lists(
    st.sampled_from(['"', "\\", "{", "}", "[", "]", ":", ",", " ", "1", "n", '"a"']),
    max_size=8,
)


def evaluate(spark, column_func, texts):
    df = table(spark, "place int, text string", enumerate(texts))
    return [
        value
        for _, value in sorted_rows(df.select("place", column_func(F.col("text"))))
    ]


def silver_row(spark, payload, unwrap):
    return sorted_rows(
        to_silver(table(spark, "value string", [(payload,)]), ITEMS, unwrap)
    )[0]


def loads_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=30))
def test_encode_decode_round_trips_arbitrary_text(spark, texts):
    encoded = evaluate(spark, lambda text: wire_encode(text).cast("string"), texts)
    assert [json.loads(text) for text in encoded] == texts
    assert (
        evaluate(spark, wire_decode, encoded + [json.dumps(text) for text in texts])
        == texts * 2
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(pieces=st.lists(JSON_LIKE_TEXT.map("".join), min_size=60))
def test_decoding_is_as_strict_as_a_json_parser(spark, pieces):
    texts = [
        template % piece
        for piece in pieces
        for template in ("%s", '"%s"', "{%s}", '{"a":%s}', '{"a":1}%s')
    ]
    values = [loads_or_none(text) for text in texts]
    assert evaluate(spark, is_json_object, texts) == [
        isinstance(value, dict) for value in values
    ]
    assert evaluate(spark, wire_decode, texts) == [
        v if isinstance(v, str) else t for v, t in zip(values, texts)
    ]


def test_json_injection_is_treated_as_malformed(spark):
    texts = [
        '"a"],"x":[1',
        '{"OrderID":"a"}],"x":[1',
        '"a","b"]}',
        "{},{}]}",
        '"a"]} {"values":["b"',
        "{}]}",
    ]
    texts += ['"a"],"values":["b"', '{}],"values":[{}', '"a",null],"x":[1']
    assert evaluate(spark, wire_decode, texts) == texts
    assert not any(evaluate(spark, is_json_object, texts))


def test_serialization_preserves_key_order_and_null_fields(spark):
    record = item(item_name='Crêpe "XL"\n', quantity=None)
    [(payload,)] = sorted_rows(
        serialize_records(table(spark, STORED_ITEMS_SCHEMA, [record]), ITEMS).select(
            message_text()
        )
    )
    assert list(json.loads(json.loads(payload)).items()) == list(
        zip(ITEMS.keys, record)
    )


def test_strip_escapes_removes_outermost_quotes_and_all_backslashes(spark):
    texts = ['"é"', '""a""', '"', '"a', 'a"', '\\"a\\\\b', "", None]
    assert evaluate(spark, strip_escapes, texts) == [
        "é",
        '"a"',
        "",
        "a",
        "a",
        '"ab',
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("name", "stripped_name"),
    [
        ("Soup", "Soup"),
        ("Café", "Cafu00e9"),
        ("a\\b", "ab"),
        ("a\nb", "anb"),
        ('a "b"', None),
    ],
)
def test_only_decode_mode_preserves_escaped_characters(spark, name, stripped_name):
    payload = encode_record(ITEMS, item(item_name=name))
    assert silver_row(spark, payload, "decode") == item(item_id="1", item_name=name)
    expected_stripped = (
        item(item_id="1", item_name=stripped_name) if stripped_name else ALL_NULL
    )
    assert silver_row(spark, payload, "strip") == expected_stripped


@pytest.mark.parametrize("price", [50.5, 50.0, "50", "", True, 2**31, [50], {"a": 50}])
def test_type_mismatch_nulls_only_the_affected_field(spark, price):
    assert silver_row(
        spark, encode_record(ITEMS, item(unit_price=price)), "decode"
    ) == item(item_id="1", unit_price=None)


def test_invalid_unwrap_mode_raises(spark):
    with pytest.raises(ValueError, match="unwrap"):
        silver_row(spark, "{}", "guess")


def test_schema_drift_uses_last_duplicate_key_and_infers_numeric_types_from_literals(
    spark,
):
    payload = '{"a": 1, "b": 1e2, "c": -123456789012345678901234567890, "d": "true", "": "7", "a": null}'
    drift = detect_schema_drift(
        table(spark, MESSAGE_SCHEMA, [message("orders", 0, payload)])
    )
    assert sorted_rows(drift.select("json_key", "json_type")) == [
        ("", "string"),
        ("a", "null"),
        ("b", "float"),
        ("c", "integer"),
        ("d", "string"),
    ]
