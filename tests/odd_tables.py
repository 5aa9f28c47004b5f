"""Generate a small edge-case version of every input table. All names, texts and malformed lines are synthetic.

Values are sampled from small pools to produce duplicate keys, frequent ties and timestamps exactly on boundaries.
"""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

from tests.building import NOON, RUN_AT, format_iso, append_table_file, add_duration

RUNS = [add_duration(RUN_AT, days=days) for days in (0, 1, 2, 9, 45)]
AUTHORS = ["bot"] * 5 + [
    "ann",
    "Ann",
    "ann ",
    "",
    None,
    "ｚ",
    "😀",
    "bo",
    "cy",
    "di",
    "ed",
]
POSTS = ["mega"] * 3 + ["p1", "P1", "p2", "p3"]
TEXT_FRAGMENTS = [
    *[
        "good",
        "GOOD",
        "bad",
        "bad",
        "awful",
        "awful",
        "okay",
        "schön",
        "最悪",
        "context",
        "Acme",
        "acme",
        "zenit",
    ],
    *[
        "battery",
        "akku",
        "Camera",
        "e\u0301",
        "5m²",
        "\x1f",
        "\u00a0",
        "\u2028",
        "\n",
        "\u200b",
        "go\u200dod",
        "🙂",
    ],
    *[
        ">",
        "\\>",
        "u/good",
        "@bad",
        "@@bad",
        "[good](https://WWW.x.test./a)",
        "http://www.www.y.test",
        "http://...",
    ],
]


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.03:
        return " ".join(["meh"] * rng.randrange(506, 514) + ["good"] * 2)
    fragments = rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))
    return (
        rng.choice([" ", " ", " ", ""]).join(fragments) if rng.random() < 0.93 else None
    )


def _random_created_at(rng: random.Random) -> datetime:
    if rng.random() < 0.01:
        return datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=UTC)
    day_offset = rng.choice([0, 0, 0, 0, 1, 4.5, 7, 14, 19])
    jitter_micros = rng.choice([0, 0, 0, 1, -1])
    return add_duration(
        NOON, days=day_offset, minutes=5 * rng.randrange(14), microseconds=jitter_micros
    )


def _with_duplicates(rng: random.Random, rows: list[dict], key: str) -> list[dict]:
    keyed_rows = [
        {**row, key: 300_000 * index - 900_000} for index, row in enumerate(rows)
    ]
    return sorted(
        keyed_rows + rng.choices(keyed_rows, k=len(rows) // 6), key=lambda row: row[key]
    )


def _random_record(rng: random.Random) -> dict:
    return {
        "run_at": rng.choice(RUNS),
        "platform_id": rng.choice([1, 1, 1, 1, 2, 2, 3]),
        "post_id": rng.choice(POSTS),
        "body": _random_text(rng),
        "score": rng.choice([None, -3, 0, 1, 1, 12, 2**32 - 1, 2**32]),
        "created_at": _random_created_at(rng),
    }


def _random_comment(rng: random.Random) -> dict:
    index = rng.randrange(150)
    parent_index = rng.choice(
        [index - 1, index - 1, index - 2, index - 3, 0, index, index + 1]
    )
    return {
        **_random_record(rng),
        "comment_id": f"c{index}",
        "body": _random_text(rng.choice([rng, random.Random(index)])),
        "author": rng.choice(AUTHORS),
        "depth": rng.choice([index] * 12 + [0, 0, 1, -1, 40_000]),
        "parent_id": rng.choice([f"c{parent_index}"] * 12 + [None, ""]),
    }


def _random_polarized_comment(rng: random.Random, index: int) -> dict:
    """Generate a comment for a day on which sentiment about one product is split almost evenly."""
    body = rng.choice(["acme bad", "acme good"])
    created_at = add_duration(days=3, minutes=30 * rng.randrange(20))
    return {
        **_random_comment(rng),
        "comment_id": f"surge{index}",
        "body": body,
        "created_at": created_at,
    }


def _random_label(rng: random.Random, record: dict) -> dict:
    return {
        "seq": record["seq"] + (rng.random() < 0.1),
        "labelled_at": add_duration(
            record["run_at"],
            hours=rng.choice([0, 6, -6, 30]),
            microseconds=rng.choice([0, 1]),
        ),
        "lang": rng.choice(["en", "en", "en", "de", "all", "unknown", None]),
        "model_label": rng.choice(
            ["LABEL_0"] * 9 + ["LABEL_1", "LABEL_2"] * 2 + ["label_2", "", None]
        ),
        "model_score": rng.choice([None, 0.1, 0.75]),
    }


def _random_items(rng: random.Random, item_factory, max_length: int) -> list | None:
    length = rng.choice([None, 0, 1, 2, 3, 5, max_length])
    return (
        None
        if length is None
        else [item_factory() if rng.random() < 0.93 else None for _ in range(length)]
    )


def _random_responses(rng: random.Random) -> dict[str, list[dict]]:
    def random_post_id() -> str | None:
        return rng.choice([None, *(f"p{index}" for index in range(12))])

    def random_comment_id() -> str | None:
        return rng.choice([None, *(f"c{index}" for index in range(14))])

    def random_epoch() -> float | None:
        cutoff = RUN_AT.timestamp() - 86_400
        return rng.choice(
            [RUN_AT.timestamp() - 0.5] * 9
            + [cutoff, cutoff - 0.5, 0.0, -0.5, 253_402_300_800.0, None]
        )

    def random_published_at() -> str | None:
        malformed = [
            "2024-11-31T00:00:00Z",
            "2024-11-21T24:00:00Z",
            "2024-11-21T10:00:00.5Z",
            "2024-11-21T1:00:00Z",
        ]
        edge_cases = [
            "2024-11-20T00:00:00Z",
            "2024-11-19T23:59:59Z",
            "2024-11-21T10:00:00Z\n",
            "",
            None,
        ]
        return rng.choice(
            [format_iso(add_duration(days=1))] * 18 + malformed + edge_cases
        )

    def random_snippet() -> dict | None:
        text_fields = {
            "textOriginal": _random_text(rng),
            "title": _random_text(rng),
            "description": _random_text(rng),
        }
        metadata = {
            "authorDisplayName": rng.choice(AUTHORS),
            "likeCount": rng.choice([None, 4]),
        }
        return (
            {**text_fields, **metadata, "publishedAt": random_published_at()}
            if rng.random() < 0.95
            else None
        )

    def random_tree(depth: int) -> list:
        def random_node() -> dict:
            fields = {
                "kind": rng.choice(["comment"] * 8 + ["more", None]),
                "count": rng.choice([3, None, "3"]),
                "id": rng.choice([random_comment_id()] * 9 + [7]),
                "author": rng.choice(
                    [{"name": rng.choice(AUTHORS)}] * 9
                    + [{"name": "[deleted]"}, "ann", None]
                ),
                "body": rng.choice([_random_text(rng)] * 9 + [["good"]]),
                "score": rng.choice([-2, 5, "5", True, 2**63, None]),
                "created_utc": rng.choice(
                    [random_epoch()] * 9 + [1_732_000_000, "1732000000", True]
                ),
                "parent_id": rng.choice(
                    [f"t1_{random_comment_id()}"] * 5 + ["t1_c1_x", "c1", "t1_", 5]
                ),
                "replies": (
                    rng.choice([random_tree(depth + 1)] * 5 + [None, {"id": "c1"}])
                    if depth < 3
                    else []
                ),
            }
            return {
                name: value for name, value in fields.items() if rng.random() < 0.97
            }

        return [
            random_node() if rng.random() < 0.9 else rng.choice([None, 1, [{}]])
            for _ in range(rng.randrange(4))
        ]

    def random_tree_json() -> str | None:
        valid_json = json.dumps(random_tree(0))
        return rng.choice(
            [valid_json] * 12 + [valid_json[:-1], valid_json + "]", "{}", "", None]
        )

    def random_search_fields() -> dict:
        return {
            "run_kind": rng.choice(["daily", "initial", "posts_only"]),
            "plan_id": rng.choice([1, 1, 1, 2, 9]),
        }

    def random_submission() -> dict:
        text_fields = {
            "title": _random_text(rng),
            "selftext": _random_text(rng),
            "url": rng.choice([None, "https://x.test"]),
        }
        return {
            "id": random_post_id(),
            "created_utc": random_epoch(),
            "score": rng.choice([None, -1, 5, 9]),
            **text_fields,
        }

    def random_video() -> dict:
        return {
            "id": rng.choice([{"videoId": random_post_id()}] * 9 + [None]),
            "snippet": random_snippet(),
        }

    def random_thread() -> dict:
        thread_snippet = {
            "totalReplyCount": rng.choice([None, -1, 0, 2, 2, 250]),
            "topLevelComment": {"snippet": random_snippet()},
        }
        return {
            "id": random_comment_id(),
            "snippet": thread_snippet if rng.random() < 0.95 else None,
        }

    payload_factories = {
        "reddit_search": lambda: {
            **random_search_fields(),
            "subreddit": rng.choice(["a", "A", "b"]),
            "keyword": rng.choice(["acme", "Acme  battery", "other"]),
            "items": _random_items(rng, random_submission, 60),
        },
        "reddit_trees": lambda: {
            "post_id": random_post_id() or "none",
            "comments_json": random_tree_json(),
        },
        "youtube_search": lambda: {
            **random_search_fields(),
            "search_query": rng.choice(["acme", "acme", "Acme"]),
            "page_no": rng.choice([-1, 0, 0, 1, 2, 3]),
            "next_page_token": rng.choice(["next", "next", "next", "", None]),
            "items": _random_items(rng, random_video, 55),
        },
        "youtube_threads": lambda: {
            "video_id": random_post_id() or "none",
            "items": _random_items(rng, random_thread, 104),
        },
        "youtube_replies": lambda: {
            "thread_id": random_comment_id() or "none",
            "items": _random_items(
                rng,
                lambda: {"id": random_comment_id(), "snippet": random_snippet()},
                104,
            ),
        },
    }

    def random_envelope() -> dict:
        error_reason = rng.choice([None] * 12 + ["commentsDisabled", "quota", ""])
        return {
            "run_at": rng.choice(RUNS[:2]),
            "fetched_at": rng.choice(RUNS[:3]),
            "error_reason": error_reason,
        }

    return {
        feed: _with_duplicates(
            rng,
            [{**random_envelope(), **payload_factory()} for _ in range(140)],
            "response_id",
        )
        for feed, payload_factory in payload_factories.items()
    }


def _random_raw_line(rng: random.Random) -> dict:
    fields = {
        "response_id": rng.choice([1] * 12 + [-(2**63), 2**63, 1.0, "1", True, None]),
        "run_at": rng.choice(
            [format_iso(RUN_AT)] * 12
            + ["2024-02-30T00:00:00Z", "2024-11-20 22:00:00", 5, None]
        ),
        "error_reason": rng.choice([None] * 6 + ["quota", "", False, {}]),
        "items": rng.choice([[], [1, [2, 3], {}], [None], None, "[1]", {}]),
        "comments": rng.choice([[], [{}, {}], None, 0]),
        "Items": 1e-3,
    }
    valid_json = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )
    malformed = [
        valid_json[:-1],
        valid_json + valid_json,
        valid_json + ",1",
        valid_json + "]",
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
        " ",
        None,
    ]
    line_text = rng.choice(
        [valid_json] * 20 + [f" {valid_json}\t", '{"response_id": NaN, }', *malformed]
    )
    return {
        "feed": rng.choice(
            ["reddit_trees", "reddit_search", "youtube_replies", "unheard_of"]
        ),
        "line_text": line_text,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    comments = _with_duplicates(
        rng,
        [
            _random_comment(rng) if n % 15 else _random_polarized_comment(rng, n)
            for n in range(750)
        ],
        "seq",
    )
    labels = [
        _random_label(rng, record)
        for record in {record["seq"]: record for record in comments}.values()
    ]
    posts = [
        {
            **_random_record(rng),
            "title": _random_text(rng),
            "url": rng.choice([None, "", "ü"]),
        }
        for _ in range(24)
    ]
    terms = [
        "a",
        "A",
        "b",
        "acme",
        "Acme  battery",
        "battery ACME acme",
        "good",
        "schon",
        "schön",
        "?!",
    ]
    kinds = ["subreddit", "keyword", "query"]
    topics = ["hardware", "general", None]
    polarities = {
        "good": 1,
        "schön": 2,
        "okay": 0,
        "bad": -1,
        "awful": -1,
        "最悪": -1,
        "Meh": 5,
        "it's": 1,
        "\\": 1,
    }
    products = {"acme": "Acme", "zenit": "Zenit", "okay": "Okay", "never": "Never"}
    aspects = {
        "battery": "battery",
        "akku": "battery",
        "camera": "camera",
        "context": "Acme",
    }
    return {
        **_random_responses(rng),
        "comment_records": comments,
        "comment_labels": labels + labels[::7],
        "post_records": _with_duplicates(
            rng, [*posts, {**posts[0], "post_id": "silent"}], "seq"
        ),
        "landing_lines": [_random_raw_line(rng) for _ in range(300)],
        "search_terms": [
            {
                "plan_id": rng.choice([1, 2]),
                "list_pos": rng.randrange(3),
                "term": rng.choice(terms),
            }
            | {"kind": rng.choice(kinds), "topic": rng.choice(topics)}
            for _ in range(50)
        ],
        "sentiment_lexicon": [
            {"word": word, "polarity": polarity}
            for word, polarity in polarities.items()
        ],
        "subject_words": [
            {"word": word, "kind": kind, "subject": subject}
            for kind, entries in (("product", products), ("aspect", aspects))
            for word, subject in entries.items()
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the generated tables to a data directory and return its path."""
    for name, rows in generate_edge_case_tables(seed).items():
        append_table_file(data_dir, name, rows)
    return str(data_dir)
