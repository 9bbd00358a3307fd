"""Tests for parsing JSON pages, messages and rate documents. Malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

from tests.helpers import assert_rows_equal, make_df
from tillhouse.sources import rates, topic
from tillhouse.sources.json_shapes import ORDER_SCHEMA, with_parsed_json

DAY = date(2026, 1, 1)
NOON = datetime(2026, 1, 1, 12)


def test_parses_only_well_formed_objects_matching_schema(spark):
    valid_json = [
        "{}",
        ' {"order_id": null, "items": [], "extra": {"status": 5}}\n',
        '{"items": [{"quantity": 9223372036854775807, "unit_price": 5}]}',
    ]
    invalid_json = [
        "",
        "null",
        "5",
        "[]",
        "[{}]",
        "{} {}",
        "{}}",
        '{"order_id": "O1"',
        "{'a': 1}",
    ]
    invalid_json += [
        '{"order_id": 5}',
        '{"status": {"a": 1}}',
        '{"items": {}}',
        '{"items": [5]}',
    ]
    invalid_json += ['{}, "more": {}', '{}}, "more": {"a": {}']
    invalid_json += ['{},"end of text":null}} junk', '{"order\\u005fid": 5}']
    invalid_json += [
        f'{{"items": [{{"{field}": {value}}}]}}'
        for field, value in [
            ("quantity", '"2"'),
            ("quantity", 2.5),
            ("quantity", 2**63),
            ("unit_price", "NaN"),
            ("unit_price", '"NaN"'),
            ("product_id", "true"),
        ]
    ]
    raw_df = make_df(spark, "text string", zip(valid_json + invalid_json))
    parsed_df = with_parsed_json(raw_df, "text", ORDER_SCHEMA, "parsed")
    assert_rows_equal(
        parsed_df.filter("parsed IS NOT NULL").select("text"), zip(valid_json)
    )


def test_explode_drops_null_items_and_emits_one_row_for_empty_array(spark):
    values = [
        '{"items": [{"quantity": 7}, {}]}',
        '{"items": []}',
        '{"items": null}',
        "{}",
        None,
    ]
    messages = [(offset, 0, NOON, "O1", value) for offset, value in enumerate(values)]
    lines_df = topic.explode_message_lines(make_df(spark, "order_messages", messages))
    expected = [(0, 1, 7), (0, 2, None), (1, 0, None)]
    assert_rows_equal(lines_df.select("topic_offset", "item_pos", "quantity"), expected)


def test_kafka_timestamps_are_converted_to_business_timezone(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    record = (b"O1", None, 2, 7, datetime(2026, 1, 1, 8, tzinfo=UTC))
    messages_df = topic.from_kafka_records(make_df(spark, schema, [record]))
    assert messages_df.dtypes == make_df(spark, "order_messages", []).dtypes
    assert_rows_equal(messages_df, [(7, 2, NOON, "O1", None)])


def test_rates_use_only_latest_valid_document(spark):
    bodies = [
        '{"rates": {"OLD": 2}}',
        '{"rates": {"\\tusd ": 0.5, "USD": 0.4, "EUR": null, "NIL": 0}}',
        '{"rates": {"USD": "0.1"}}',
        '{"rates": {"USD": null}}',
        '{"error": "quota"}',
    ]
    documents = [
        (NOON.replace(minute=minute), body) for minute, body in enumerate(bodies)
    ]
    documents.append((datetime(2026, 1, 2), '{"rates": {"USD": 9}}'))
    rates_df = rates.get_rates_as_of(make_df(spark, "rate_documents", documents), DAY)
    assert_rows_equal(rates_df, [("USD", 0.5, Decimal(2)), ("NIL", 0.0, Decimal(0))])
