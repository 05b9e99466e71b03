"""A small dataset of edge cases covering every input table.

All data is synthetic, including the deliberately malformed JSON. Values are sampled from short
lists, so ties, duplicates and boundary values are common. The data is skewed: the first value of
each list accounts for a third of the rows.
"""

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from datetime import timedelta
from random import Random

from tests.support import timestamp_at

CATEGORIES = (
    "sports",
    "health",
    "business",
    "general",
    "Sports",
    "science ",
    "007",
    "économie",
    "arts/culture",
    " ",
    "__HIVE_DEFAULT_PARTITION__",
    "long" * 80,
)
URLS = (
    "https://withdrawn.example/",
    None,
    "",
    "HTTP://A.example/x/?utm_a=1&b=2#top",
    "https://a.example/x?b=2&",
    "https://a.example/x//?&b=2",
    "https://A.example?path=/y/",
    "https://a.example/?path=/y/#a?b",
    "ftp://a.example/x",
    "https://ｚ.example/",
    "https://😀.example/",
    *(f"https://news.example/{number}" for number in range(45)),
)
TITLES = (
    "[Withdrawn]",
    None,
    "",
    "?!",
    "Harbour reopens after storm",
    "HARBOUR  reopens, after storm!",
    'The "storm" \\ of 2024\n',
    "Élan für Straße 12345",
    "Буря закрыла порт 😀",
    *(
        f"{verb} {noun}"
        for verb in ("Late", "Storm")
        for noun in ("goal", "rally", "harbour")
    ),
)
DESCRIPTIONS = ("Ships are back.", None, "", " ", "😀" * 40, "word " * 500)
SOURCES = (
    "[Withdrawn]",
    None,
    "",
    "*",
    "Coast Post",
    "coast post",
    "Coast Post ",
    "Hill Wire",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "yesterday",
    "2024-02-30T00:00:00Z",
    "2024-03-11",
    "2024-03-11 09:30:00",
    "2024-03-11T11:30:00.1239999+02:00",
    "1969-12-31T23:59:59.5Z",
    "Tue, 05 Mar 2024 09:30:00 GMT",
    "Fri, 30 Feb 2024 09:30:00 GMT",
    "1710000000",
    "171000000",
)
MALFORMED_VALUES = (
    None,
    b"",
    b" \n",
    b"null",
    b"{}",
    b"7",
    b'[{"title": "a"}]',
    b'{"title": "cut',
    b'{"title": "\xff\xfe"}',
    b'{"url": "a"} junk',
    b'{"url": "a"}, {"url": "b"}',
    b"{'url': 'a'}",
    b'{"title": 7, "source": {"name": "N"}, "category": true, "URL": [1], "a \\"b\\" ": "7"}',
    b'{"key: " :\t"", ":": -1.5, "\\u0022 ": false, "": "null", "x": "\\":\\"", "y": "{}"}',
)
MALFORMED_BODIES = (
    None,
    "",
    "<html>busy</html>",
    "{}",
    "[]",
    '{"articles": null}',
    '{"articles": []}',
    '{"articles": "none"}',
    '{"articles": {"url": "a"}}',
    '{"Articles": [{"url": "a"}]}',
    '{"articles": [{"url": "a"}',
    '{"articles": [{"url": "a"}]} junk',
    '{"articles": [7, null, [], {"url": "a", "source": "Coast Post"}, {"title": 7}]}',
)


class _RandomDataGenerator(Random):
    def skewed(self, values: Sequence) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def sometimes(self, edge_cases: Sequence, default: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.2 else default

    def publish_time(self) -> datetime:
        outliers = (
            datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
            timestamp_at(days=-900),
            timestamp_at(days=5, hours=13),
        )
        typical = timestamp_at(
            days=self.randrange(-8, 5), minutes=20 * self.randrange(6)
        )
        return self.skewed([timestamp_at(), *outliers, *[typical] * 20])

    def send_time(self) -> datetime:
        typical = timestamp_at(
            15 * self.randrange(16) + self.randrange(2), microseconds=self.randrange(2)
        )
        return self.skewed([timestamp_at(), *[typical] * 9])

    def texts(self) -> dict:
        choices = {
            "title": TITLES,
            "description": DESCRIPTIONS,
            "url": URLS,
            "source": SOURCES,
        }
        if self.random() < 1 / 3:
            return {name: values[0] for name, values in choices.items()}
        return {name: self.choice(values) for name, values in choices.items()}

    def message(self) -> dict:
        published_at = self.sometimes(
            EDGE_CASE_TIMESTAMPS, self.publish_time().isoformat()
        )
        return self.texts() | {"publishedAt": published_at}

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8) + [rows[1]] * (len(rows) // 2)


def _generate_responses_and_sends(
    rng: _RandomDataGenerator, requests: list[tuple]
) -> tuple[list, list]:
    responses, messages = [], []
    for index in range(150):
        request_no, category, country, _ = rng.skewed(requests)
        fetched_at, articles = rng.send_time(), [
            rng.message() for _ in range(rng.randrange(1, 6))
        ]
        api_articles = [
            article | {"source": {"name": article["source"]}} for article in articles
        ]
        malformed_body = MALFORMED_BODIES[index // 4 % len(MALFORMED_BODIES)]
        body = json.dumps({"articles": api_articles}) if index % 4 else malformed_body
        ids = (2**40 + index, rng.skewed([1, 2, 3]), rng.randrange(12), request_no)
        error = rng.choice(["timeout", ""]) if index % 5 == 3 else None
        responses.append((*ids, category, country, fetched_at, body, error))
        for article in articles:
            sent_at = rng.choice(
                [
                    fetched_at,
                    fetched_at + (timestamp_at(1) - timestamp_at()),
                    rng.send_time(),
                ]
            )
            message_category = rng.sometimes([None, "", *CATEGORIES], category)
            messages.append(
                (sent_at, json.dumps(article | {"category": message_category}).encode())
            )
    messages += [(rng.send_time(), value) for value in MALFORMED_VALUES * 2]
    return rng.with_repeats(responses), rng.with_repeats(messages)


def _records(rng: _RandomDataGenerator, messages: list[tuple]) -> list[tuple]:
    offsets = rng.sample(range(2 * len(messages)), len(messages))
    return [
        (
            2**33 + offset,
            rng.skewed(range(0, 30, 3)),
            rng.skewed(range(3)),
            offset,
            *message,
        )
        for offset, message in zip(offsets, messages, strict=True)
    ]


def _generate_receipts(rng: _RandomDataGenerator, records: list[tuple]) -> list[tuple]:
    delays = [timedelta(seconds=seconds) for seconds in (0, -0.5, 1.5, 600, -3_600)]
    receipts = [
        (seq, rng.sometimes([None], sent_at + rng.choice(delays)))
        for seq, batch_id, _, _, sent_at, _ in records
        for _ in range(rng.randrange(3) if batch_id != 6 else 0)
    ]
    return rng.with_repeats([*receipts, (1, timestamp_at())])


def _generate_writes(
    rng: _RandomDataGenerator, stored_articles: list[dict]
) -> list[dict]:
    invalid_keys = [
        {"category": None},
        {"category": ""},
        {"publishedat": None},
        {"new_id": None},
    ]
    writes = [
        rng.skewed(stored_articles)
        | rng.choice([{}, rng.texts(), {"title": None}, {"new_id": "fresh"}])
        | rng.sometimes(invalid_keys, {})
        | {
            "write_id": write_id,
            "version": rng.skewed(range(12, 0, -1)) + rng.randrange(2),
        }
        for write_id in range(200)
    ]
    return rng.with_repeats(writes)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    poll_targets = [
        (category, country) for country in ("us", "US") for category in CATEGORIES[:5]
    ]
    requests = [
        (request_no, *target, 5)
        for request_no, target in enumerate(
            [*poll_targets, poll_targets[0], ("", "us")]
        )
    ]
    responses, messages = _generate_responses_and_sends(rng, requests)

    keys = {
        (rng.skewed(CATEGORIES), rng.publish_time(), str(n % 120)) for n in range(600)
    }
    stored_articles = [
        {"category": category, "publishedat": published_at, "new_id": new_id}
        | rng.texts()
        for category, published_at, new_id in sorted(keys)
    ]
    imports = [
        rng.texts()
        | {"category": rng.sometimes([None, ""], rng.skewed(CATEGORIES))}
        | {
            "published_at": rng.sometimes(
                [None, timestamp_at(microseconds=999)], rng.publish_time()
            )
        }
        for _ in range(150)
    ]
    views = [
        (
            view_id,
            rng.skewed([1, None, 2, 3]),
            rng.publish_time(),
            rng.sometimes([None, "", "weather"], rng.skewed(CATEGORIES[:3])),
            rng.choice([None, rng.choice(SOURCES)]),
        )
        for view_id in range(200)
    ]
    tables = {
        "poll_requests": [*requests, (99, "travel", "fr", 5)],
        "api_responses": responses,
        "topic_records": _records(rng, messages),
        "stored_articles": stored_articles,
        "article_writes": _generate_writes(rng, stored_articles),
        "article_imports": rng.with_repeats(imports),
        "category_styles": [
            ("sports", "#84A71B"),
            ("health", "f4be14"),
            ("General", "#1ee9e4"),
            ("économie", "teal"),
            ("007", "#12345"),
        ],
        "feed_views": views,
    }
    return tables | {"topic_receipts": _generate_receipts(rng, tables["topic_records"])}
