"""Tests for the message wire format and timestamp parsing. The corrupt values are synthetic."""

import json
from datetime import UTC, datetime
from random import Random

from pyspark.sql import functions as F

from headwire.functions.text import fingerprint
from headwire.functions.times import epoch_time, iso_time, mail_time
from headwire.operators.ingest import validate_records
from headwire.operators.messages import decode_messages, encode_messages
from headwire.operators.responses import extract_articles, parse_bodies
from headwire.schemas import (
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    RESPONSE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from tests.support import make_df, message, record, make_response, collect_sorted_rows

TEN_AM_UTC = datetime(2024, 1, 1, 10, tzinfo=UTC)


def create_topic_records_df(spark, values):
    return make_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [record(seq, value) for seq, value in enumerate(values)],
    )


def parse_timestamps(spark, parser, texts):
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return dict(collect_sorted_rows(df.select("text", parser("text").alias("time"))))


def test_values_other_than_single_json_object_are_corrupt(spark):
    values = [
        b"{bad",
        b"null",
        b"7",
        b'"text"',
        b'[{"title": "a"}]',
        b'{"title": "a", "source":',
        b'{"title": "a"} junk',
        b'{"title": "a"}{"title": "b"}',
        b'{"title": "a"}, {"title": "b"}',
        b'{"title": "a"}]',
        b'{"title": "a"}],"x":[1',
        b'{"title": "a"}],"envelope_closed":true} junk',
        b'{}],"held":[{"title": "a"}',
        b'{"title": "a"},{}]} junk',
        b"{'title': 'a'}",
        b'{"title": NaN}',
        b'{"title": "\xff"}',
        b'{"title": "line\nbreak"}',
    ]
    decoded = decode_messages(create_topic_records_df(spark, values))
    assert collect_sorted_rows(decoded, *MESSAGE_COLUMNS, "corrupt") == [
        (*[None] * 6, True)
    ] * len(values)


def test_null_blank_and_empty_records_are_not_corrupt(spark):
    decoded = decode_messages(
        create_topic_records_df(spark, [None, b"", b" \t\n", b"{}"])
    )
    assert (
        collect_sorted_rows(decoded, *MESSAGE_COLUMNS, "corrupt")
        == [(*[None] * 6, False)] * 4
    )


def test_keys_are_case_sensitive_and_non_string_values_become_json_text(spark):
    value = b'{"title": 7, "source": {"id": null, "name": "N"}, "publishedat": "z", "extra": 1}'
    decoded = decode_messages(create_topic_records_df(spark, [value]))
    assert collect_sorted_rows(
        decoded, "title", "source", "published_raw", "corrupt"
    ) == [("7", '{"id":null,"name":"N"}', None, False)]


def test_encoding_round_trips_and_serializes_null_fields(spark):
    texts = [
        None,
        "",
        " ",
        'a "b" \\ c',
        "tab\tnul\x00",
        "é😀\u2028",
        "null",
        "x" * 50_000,
    ]
    rows = [tuple((texts * 2)[start : start + 6]) for start in range(len(texts))]
    schema = ", ".join(f"{column} STRING" for column in MESSAGE_COLUMNS)
    encoded = encode_messages(make_df(spark, schema, rows))
    assert set(collect_sorted_rows(decode_messages(encoded), *MESSAGE_COLUMNS)) == set(
        rows
    )
    assert all(
        list(json.loads(value)) == list(MESSAGE_FIELDS)
        for (value,) in collect_sorted_rows(encoded)
    )


def generate_corrupted_copies(text, count):
    """Yield copies of ``text`` with up to three random deletions, insertions or replacements each."""
    rng = Random(0)
    tokens = ["", *'{}[]",:\\ \n0-.e', "null", "true", "{}", '"a":', "\\u00e9"]
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos] + rng.choice(tokens) + mutated[pos + rng.randint(0, 3) :]
            )
        yield mutated


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_fuzzed_message_corrupt_flags_match_python_json_parser(spark):
    valid_json = '{"title": "t", "x": [1, {"y": null}], "url": 2, "source": {"n": "s"}, "z": "\\n"}'
    texts = list(generate_corrupted_copies(valid_json, 30_000))
    decoded = decode_messages(
        create_topic_records_df(spark, [text.encode() for text in texts])
    )
    results = zip(texts, collect_sorted_rows(decoded, "seq", "corrupt"), strict=True)
    assert [
        text
        for text, (_, corrupt) in results
        if corrupt != (parse_json_object(text) is None)
    ] == []


def test_fuzzed_body_article_counts_match_python_json_parser(spark):
    def get_expected_result(text):
        page = parse_json_object(text)
        articles = (page or {}).get("articles")
        return page is None, len(articles) if isinstance(articles, list) else 0

    valid_json = '{"n": 1, "articles": [{"url": "u", "source": {"name": "s"}}, {"source": {}}, {}]}'
    texts = list(generate_corrupted_copies(valid_json, 30_000))
    parsed = parse_bodies(
        make_df(
            spark, RESPONSE_SCHEMA, [make_response(*pair) for pair in enumerate(texts)]
        )
    )
    results = zip(
        texts,
        collect_sorted_rows(parsed, "response_id", "failed", "n_articles"),
        strict=True,
    )
    assert [
        (text, row) for text, row in results if row[1:] != get_expected_result(text)
    ] == []


def test_first_matching_reject_reason_takes_precedence(spark):
    cases = [
        (b"{bad", "corrupt"),
        (None, "no_category"),
        (message(category="", publishedAt=None), "no_category"),
        (message(publishedAt=None), "no_time"),
        (message(publishedAt=""), "bad_time"),
        (message(category=" ", title=None, url=None, publishedAt="1901-01-01"), None),
    ]
    validated = validate_records(
        create_topic_records_df(spark, [value for value, _ in cases])
    )
    assert collect_sorted_rows(validated, "seq", "reason", "value") == [
        (seq, reason, value if reason else None)
        for seq, (value, reason) in enumerate(cases)
    ]


def test_parses_iso_timestamps(spark):
    expected = {
        "2024-01-01T10:00:00Z": TEN_AM_UTC,
        "2024-01-01T12:00:00+02:00": TEN_AM_UTC,
        "2024-01-01 10:00:00": TEN_AM_UTC,
        "2024-01-01T10:00:00.1239999Z": TEN_AM_UTC.replace(microsecond=123_000),
        "2024-01-01": TEN_AM_UTC.replace(hour=0),
        "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC),
    }
    invalid = [
        "",
        "now",
        "2024",
        "1704103200",
        "2024-02-30",
        "2024-01-01T25:00:00Z",
        None,
    ]
    assert parse_timestamps(
        spark, iso_time, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_rfc_1123_timestamps_require_exact_format_but_allow_wrong_weekday(spark):
    expected = {
        "Mon, 01 Jan 2024 10:00:00 GMT": TEN_AM_UTC,
        "Fri, 01 Jan 2024 10:00:00 GMT": TEN_AM_UTC,
        "Mon, 1 Jan 2024 10:00:00 GMT": None,
        "Mon, 01 JAN 2024 10:00:00 GMT": None,
        "Mon, 01 Jan 2024 10:00:00 GMT\n": None,
        "Mon, 31 Apr 2024 10:00:00 GMT": None,
    }
    assert parse_timestamps(spark, mail_time, expected) == expected


def test_epoch_timestamps_require_ten_ascii_digits(spark):
    expected = {
        "1704103200": TEN_AM_UTC,
        "170410320": None,
        " 1704103200": None,
        "١٧٠٤١٠٣٢٠٠": None,
    }
    assert parse_timestamps(spark, epoch_time, expected) == expected


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    pairs = [
        (None, ""),
        ("", None),
        (None, None),
        ("", ""),
        ("a", ",1:b"),
        ("a,", "1:b"),
    ]
    digests = make_df(spark, "a STRING, b STRING", pairs).select(fingerprint("a", "b"))
    assert digests.distinct().count() == len(pairs)


def test_malformed_article_does_not_affect_other_articles(spark):
    page = [
        {"title": "a", "source": {"name": "N"}},
        {"title": "b", "source": None},
        {"title": "c", "source": "N"},
        "no object",
        None,
    ]
    articles = extract_articles(
        make_df(spark, RESPONSE_SCHEMA, [make_response(1, page)] * 2)
    )
    assert collect_sorted_rows(articles, "pos", "title", "source", "category") == [
        (1, "a", "N", "health"),
        (2, "b", None, "health"),
        (3, "c", None, "health"),
        (4, None, None, "health"),
        (5, None, None, "health"),
    ]


def test_extracts_articles_despite_schema_mismatch_and_duplicate_key(spark):
    body = r"""{"status": "ok", "status": "ok", "articles": [
        {"title": "a", "source": "x"}, { "title": "\"b\"", "source": {"name": "N"}},
        "{\"title\": \"only text\"}", {"title": 4, "source": "{\"name\": \"only text\"}"}]}"""
    articles = extract_articles(
        make_df(spark, RESPONSE_SCHEMA, [make_response(1, body)])
    )
    assert collect_sorted_rows(articles, "pos", "title", "source") == [
        (1, "a", None),
        (2, '"b"', "N"),
        (3, None, None),
        (4, "4", None),
    ]


def test_response_fails_on_error_or_unparseable_body_but_not_empty_page(spark):
    empty_pages = [
        "{}",
        '{"articles": null}',
        '{"articles": []}',
        '{"articles": {"url": "a"}}',
    ]
    empty_pages.append('{"articles": "[{}]"}')
    invalid_bodies = [None, "", "<html>", "[]", '{"articles": [{"url": "a"}']
    responses = [
        make_response(i, body) for i, body in enumerate(empty_pages + invalid_bodies)
    ]
    responses.append(make_response(99, [{"url": "a"}], error="timeout"))
    parsed = parse_bodies(make_df(spark, RESPONSE_SCHEMA, responses))
    assert [
        failed for _, failed in collect_sorted_rows(parsed, "response_id", "failed")
    ] == ([False] * len(empty_pages) + [True] * (len(invalid_bodies) + 1))
    assert parsed.agg(F.sum("n_articles")).first()[0] == 0
