"""Tests for decoding and encoding tick payloads. All malformed input is synthetic."""

import json
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unix_seconds

from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, at, make_dataframe, values
from tickfold.functions.json_text import array_objects
from tickfold.operators.decoding import (
    decode_messages,
    decode_quotes_with_flags,
    payload_text,
)
from tickfold.operators.messages import encode_messages
from tickfold.schemas import TICK

NOON = at(hours=12)
UNREADABLE = {"unreadable": True}

# Maps each payload to its expected decoded fields and error flags, omitting null and false values.
CASES = {
    b'{"id":"a","current_price":1.5,"last_updated":"2024-08-07T12:00:00.123Z"}': {
        "id": "a",
        "current_price": 1.5,
        "last_updated": at(hours=12, milliseconds=123),
    },
    b' {"extra":{"id":"b"},\n"current_price":7,"id":"a"}\n': {
        "id": "a",
        "current_price": 7.0,
    },
    b'{"id":"a","current_price":null}': {"id": "a"},
    b'{"id":" caf\\u00e9\\t\\"\\\\ "}': {"id": ' café\t"\\ '},
    b'{"id":42,"symbol":true}': {"id": "42", "symbol": "true"},
    b'{"name":{"x":"y"}}': {"name": '{"x":"y"}'},
    b'{"id":["x",1],"market_cap":"1"}': {"id": '["x",1]', "bad_number": True},
    b'{"ID":"a"}': {},
    b"{}": {},
    b'{"id":"a","id":"b"}': {"id": "b"},
    b'{"market_cap":1,"market_cap":"2"}': {"bad_number": True},
    b'{"market_cap":"1","market_cap":2}': {"market_cap": 2.0},
    b'{"id":"NaN","market_cap":NaN}': {"id": "NaN", "market_cap": math.nan},
    b'{"market_cap":-Infinity}': {"market_cap": -math.inf},
    b'{"market_cap":"NaN"}': {"bad_number": True},
    b'{"market_cap":true}': {"bad_number": True},
    b'{"market_cap":[{"id":"b"}],"name":"n"}': {"name": "n", "bad_number": True},
    b'{"market_cap":123456789012345678901234567890}': {
        "market_cap": 1.2345678901234568e29
    },
    b'{"last_updated":"2024-08-07T14:00:00+02:00"}': {"last_updated": NOON},
    b'{"last_updated":"2024-08-07T12:00:00"}': {"last_updated": NOON},
    b'{"last_updated":"2024-08-07T12:00Z"}': {"last_updated": NOON},
    b'{"last_updated":"20240807T173000+0530"}': {"last_updated": NOON},
    b'{"last_updated":"2024-08-07"}': {"last_updated": at()},
    b'{"last_updated":"2024-08-07T00:00:00.000001999Z"}': {
        "last_updated": at(microseconds=1)
    },
    b'{"last_updated":1723032000}': {"last_updated": NOON},
    b'{"last_updated":99999999999999999999}': {},
    b'{"last_updated":"1723032000"}': {"bad_time": True},
    b'{"last_updated":"2024"}': {"bad_time": True},
    b'{"last_updated":"12:00"}': {"bad_time": True},
    b'{"last_updated":"2024-02-30T00:00:00Z"}': {"bad_time": True},
    b'{"id":"a","last_updated":"nope"}': {"id": "a", "bad_time": True},
    b'{"id":"a","current_price":': UNREADABLE,
    b'{"id":"a"}{"id":"b"}': UNREADABLE,
    b'{"id":"a"},{"id":"b"}': UNREADABLE,
    b'{"id":"a"},null]} rest': UNREADABLE,
    b'{"name":"broken\n,"id":"a"}': UNREADABLE,
    b'{"id":"a\xff"}': UNREADABLE,
    b'[{"id":"a"}]': UNREADABLE,
    b"{'id':'a'}": UNREADABLE,
    b"null": UNREADABLE,
    b"not json": UNREADABLE,
    b"": UNREADABLE,
    None: UNREADABLE,
}


def make_payload_df(spark, payloads):
    return make_dataframe(spark, "payload binary", [(payload,) for payload in payloads])


@pytest.fixture(scope="module")
def decoded(spark):
    rows = (
        decode_quotes_with_flags(make_payload_df(spark, CASES), payload_text())
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(CASES)
    return {row.pop("payload"): row for row in rows}


@pytest.mark.parametrize("payload", CASES)
def test_payload_decodes_to_expected_tick(payload, decoded):
    actual = {name: str(value) for name, value in decoded[payload].items() if value}
    assert actual == {name: str(value) for name, value in CASES[payload].items()}


def test_truncated_payloads_decode_to_all_nulls(spark):
    payload = (
        b'{"id":"a","market_cap":"1","x":{"y":[1]},"name":"n\\"}","current_price":2.5}'
    )
    prefixes = [payload[:length] for length in range(len(payload))]
    assert values(decode_messages(make_payload_df(spark, prefixes))) == [
        (None,) * 7
    ] * len(prefixes)


def fuzz_json(text, n_variants):
    """Yield variants of ``text`` with up to three random JSON insertions or replacements."""
    rng = random.Random(4)
    tokens = [
        *'"\\{}[],: \n0-.e',
        "",
        "",
        "null",
        "NaN",
        '"NaN"',
        '"id":',
        '"{',
        "\ufdd0",
    ]
    for _ in range(n_variants):
        variant = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos] + rng.choice(tokens) + variant[pos + rng.randrange(4) :]
            )
        yield variant


def parse_json_as(expected_type, text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    texts = set(
        fuzz_json(
            '{"id":"a\\"b","x":{"y":[1,"z"]},"market_cap":125,"name":"NaN"}', 5000
        )
    )
    ticks = decode_quotes_with_flags(
        make_dataframe(spark, "text string", [(text,) for text in texts]), "text"
    )
    for text, unreadable, name, cap in values(
        ticks, "text", "unreadable", "name", "market_cap"
    ):
        expected = parse_json_as(dict, text)
        assert unreadable == (expected is None), text
        if expected and isinstance(expected.get("name"), str):
            assert name == expected["name"], text
        raw_cap = (expected or {}).get("market_cap")
        assert str(cap) == str(
            float(raw_cap) if type(raw_cap) in (int, float) else None
        ), text


def test_array_objects_matches_strict_parser_on_fuzzed_bodies(spark):
    texts = set(
        fuzz_json('[{"id":"{a","cap":NaN,"x":["NaN"]},"{}",null,{"n":125}]', 5000)
    )
    bodies = make_dataframe(spark, "text string", [(text,) for text in texts])
    for text, items in values(bodies.withColumn("items", array_objects("text"))):
        elements = parse_json_as(list, text)
        expected = elements and [
            item if isinstance(item, dict) else None for item in elements
        ]
        actual = items and [item and json.loads(item) for item in items]
        assert json.dumps(actual) == json.dumps(expected), text


def test_epoch_milliseconds_are_read_as_seconds(spark):
    ticks = decode_messages(make_payload_df(spark, [b'{"last_updated":1723032000000}']))
    assert values(ticks.select(unix_seconds("last_updated").alias("s"))) == [
        (1723032000000,)
    ]


def test_decoding_supports_custom_fields(spark):
    messages = make_payload_df(spark, [b'{"ath":3,"id":"a"}', b'{"ath":"3"}'])
    assert values(decode_messages(messages, {"ath": "double"})) == [(None,), (3.0,)]
    with pytest.raises(ValueError, match="boolean"):
        decode_messages(messages, {"verified": "boolean"})


def nullable(strategy):
    return st.none() | strategy


TEXT_STRATEGY = nullable(
    st.text() | st.sampled_from(['"market_cap":"NaN"', "NaN", "\ufdd0", "\\"])
)
NUMBER_STRATEGY = nullable(st.floats())
TIMESTAMP_STRATEGY = nullable(st.integers(-(2**55), 2**57))


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*[TEXT_STRATEGY] * 3, *[NUMBER_STRATEGY] * 3, TIMESTAMP_STRATEGY),
        min_size=60,
        max_size=60,
    )
)
def test_encode_decode_round_trip_is_lossless(spark, ticks):
    encoded = encode_messages(make_dataframe(spark, TICK, ticks))
    round_tripped = decode_messages(encoded).drop("topic")
    assert_same_rows(round_tripped, make_arrow_table(TICK, ticks), exact=True)


def test_encoding_sets_topic_and_includes_null_fields(spark):
    tick = ("Odd id ", None, "n", 0.1, None, 3.0, at(microseconds=1))
    ((topic, payload),) = values(
        encode_messages(make_dataframe(spark, TICK, [tick]), prefix="fx_")
    )
    assert topic == "fx_Odd id "
    assert json.loads(payload) == {
        "id": "Odd id ",
        "symbol": None,
        "name": "n",
        "current_price": 0.1,
        "market_cap": None,
        "total_volume": 3.0,
        "last_updated": "2024-08-07T00:00:00.000001Z",
    }
