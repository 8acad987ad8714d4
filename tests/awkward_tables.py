"""Edge-case test data with a few rows per table.

All posts, accounts, replies and malformed lines are synthetic.
"""

import json
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from postlytics.sources.weights import as_lists

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 1, 23, 0, tzinfo=UTC)
LONG_TEXT = "this text is long enough to use"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def entities(hashtags=(), urls=()) -> dict:
    return {
        "hashtags": [{"text": text} for text in hashtags],
        "urls": [{"expanded_url": url} for url in urls],
    }


def dump_line(id_str="1", text=LONG_TEXT, hashtags=(), urls=(), **fields) -> str:
    post = {"id_str": id_str, "full_text": text, "entities": entities(hashtags, urls)}
    return json.dumps(post | fields)


def fetch(
    id_str, text=LONG_TEXT, hashtags=(), urls=(), written=0, delay=1, **fields
) -> dict:
    row = {
        "id_str": id_str,
        "created_at": at(written),
        "collected_at": at(written + delay),
        "user_id": 1,
        "full_text": text,
        "lang": "en",
        "entities": entities(hashtags, urls),
        "repost_of": None,
        "reply_to": {"2": "1", "3": "2", "5": "5"}.get(id_str, "not stored"),
        "repost_count": 1,
        "favorite_count": 2,
    }
    return row | fields


MANY_TAGS = [f"t{number}" for number in range(70)]
LINKS = [
    "HTTP://User:pw@WWW.Site.example:80/A",
    "http://site.example/a",
    "https://:8/",
    "ftp://x",
]

POSTS = [
    fetch(
        "1",
        f"RT @someone: {LONG_TEXT} bad #A https://x.example/#no",
        ["A", "a", "B"],
        LINKS,
    ),
    fetch(
        "1",
        f"RT @someone: {LONG_TEXT} bad #A https://x.example/#no",
        ["A", "a", "B"],
        LINKS,
    ),
    fetch(
        "2", f"{LONG_TEXT} good 𝐚 #ΟΔΟΣ #İz", ["ΟΔΟΣ", "İz", "a", "b"], ["a"], delay=60
    ),
    fetch("3", LONG_TEXT, ["old"], written=30),
    fetch(
        "3", None, ["b", "c"], written=30, delay=60.001, lang=None, repost_count=None
    ),
    fetch(
        "4",
        "",
        ["", None, "b", "C"],
        [None, "", "two\twords\nhere "],
        written=61,
        repost_of="1",
    ),
    fetch("5", "😀 " * 30, entities=None, written=61, user_id=2, repost_of="404"),
    fetch(
        "6",
        "x" * 999 + " yz",
        entities={"hashtags": [None], "urls": None},
        written=-9000,
    ),
    fetch(
        "7",
        "नमस्ते\u00a0दुनिया\u001c" * 5,
        MANY_TAGS,
        written=3000,
        lang="und",
        repost_of="1",
    ),
    fetch(
        "10",
        "exactly twenty chars",
        MANY_TAGS,
        written=3000.5,
        user_id=2,
        repost_of="4",
    ),
    fetch("11", "word " * 5000, ["0"], written=20000, delay=-19990, user_id=3),
    fetch("12", LONG_TEXT, ["a"], written=45, delay=59, user_id=3),
]

DUMP = [
    dump_line(
        "1", f"{LONG_TEXT} bad,", ["Spark", "SPARK"], ["https://x.example/AbC d"]
    ),
    dump_line(
        "20",
        f"{LONG_TEXT} good",
        ["URLs:", " pad\nu"],
        ["u"],
        user={"id": 2**60},
        lang="fr",
    ),
    "\u00a0" + dump_line("21", created_at="Wed Mar 06 12:00:00 +0530 2024") + "\u001f",
    dump_line("22", None, created_at="Fri Feb 30 12:00:00 +0000 2024", entities=None),
    dump_line(
        "23",
        "short",
        [None, ""],
        created_at="yesterday",
        deep={"a": [[1, {"b": None}]]},
    ),
    dump_line("1", f"{LONG_TEXT} bad good", ["x"], repost_count=7),
    dump_line("1", f"{LONG_TEXT} bad good", ["x"], repost_count=None),
    dump_line("", LONG_TEXT, ["no_id"]),
    dump_line(None, reposted_status={"id_str": "9", "entities": entities(["nested"])}),
    '{"delete": {"status": {"id_str": "2"}}}',
    "{}",
    "",
    " \t",
    "null",
    "7",
    '"keep-alive"',
    f"[{dump_line()}]",
    dump_line() + dump_line(),
    f"{dump_line()},{dump_line()}",
    dump_line() + ",",
    dump_line() + "] and more",
    dump_line()[:-1],
    dump_line().replace('"', "'"),
    '{"entities": {"hashtags": [{"text": "comma"}],}, "id_str": "30"}',
    '{"id_str": "31", "repost_count": NaN}',
]

TEXT_LINES = [
    "hi, i am sam. i am",
    "",
    " \t",
    "a\fb\vc\u00a0d  Hi,",
    "hi, i am sam. i am",
]
COUNT_LINES = [
    *(
        "a\t1",
        "a\t999999999999999",
        "A\t+007",
        "\u00a0b c\t-3 ",
        "b c\t3",
        "",
        "\t4",
        "z\t0",
    ),
    *("a\t1\t", "a\t1\t2", "a\t1.0", "a\t 1", "a\t٣", "a\t" + "1" * 16, "a \t2"),
]

LABELS = [
    ("1", "Positive", at(1)),
    ("1", "Neutral", at(1)),
    ("1", "Error: Late", at(2)),
    ("2", "Error: B", at(1)),
    ("2", "Error: A", at(1)),
    ("2", "Error: A", at(1)),
    ("6", None, at(1)),
    ("7", "positive", at(1)),
    ("11", "Negative", at(1)),
    ("11", "Positive", at(2)),
    ("404", "Negative", at(1)),
]

GOOD_REPLY = '{"sentiments": [" positive\u00a0", "NEGATIVE"]}'
RESPONSES = [
    GOOD_REPLY,
    f"\u2003```json\n{GOOD_REPLY}\n```\n",
    f"```\n{GOOD_REPLY}```",
    f"```json\u00a0{GOOD_REPLY}",
    f"{GOOD_REPLY} Anything else?",
    GOOD_REPLY.replace('"', "'"),
    '{"sentiments": ["mixed", ["Negative"]]}',
    '{"sentiments": [null, 3]}',
    '{"sentiments": ["Positive"]}',
    '{"sentiments": "ok"}',
    '{"sentiments": "[1, 2]"}',
    '{"sentiments": {"a": 1, "b": 2}}',
    '{"sentiments": null}',
    '{"sentiments": 2}',
    '{"sentiments": true}',
    '{"sentiments": [NaN, 1]}',
    '{"Sentiments": ["Positive", "Negative"]}',
    '["Positive", "Negative"]',
    "null",
    "",
    None,
]
CALL_HISTORIES = [
    *([(1, None, response)] for response in RESPONSES),
    [],
    [(1, "Blocked", None), (2, None, GOOD_REPLY)],
    [(1, "PermissionDenied", GOOD_REPLY), (2, None, GOOD_REPLY)],
    [(1, "ResourceExhausted", None), (3, None, GOOD_REPLY), (3, None, GOOD_REPLY)],
    [
        (1, None, "{"),
        (2, None, "[]"),
        (3, "DeadlineExceeded", None),
        (4, None, GOOD_REPLY),
    ],
    [(0, None, GOOD_REPLY), (4, None, GOOD_REPLY)],
]

LABELED = [
    *[("a", "good day", "Positive")] * 3,
    ("a", "good day", "Neutral"),
    ("b", "Bad\tday,\u00a0BAD", "Negative"),
    ("b", 'say "bad",\r\nthen\\ go\n ', "Negative"),
    (None, " ", "Neutral"),
    ("c", "<PAD> <UNK> unseen", "Neutral"),
    ("c", "<PAD> <UNK> unseen", "Negative"),
    ("d", "", "Positive"),
    ("e", None, "Positive"),
    ("f", "day", "positive"),
    ("g", "day", "Error: Blocked"),
    ("h", "good " * 300, None),
]

SCORES = [
    ("a", "Negative", [1.0, 1.0, 0.0]),
    ("a", "Positive", [900.0, 0.0, -900.0]),
    ("b", "Positive", [2.0, 0.0, 0.0]),
    ("b", "Neutral", [2.0, 0.0, 0.0]),
    ("e", "Neutral", [2.0, 0.0, 1.0]),
    (None, "Negative", [0.0, 5.0, 0.0]),
    ("x", "neutral", [0.0, 1.0, 0.0]),
    ("x", None, [0.0, 1.0, 0.0]),
    *(
        ("x", "Neutral", logits)
        for logits in (None, [], [1.0, 2.0], [1.0, 2.0, 3.0, 4.0])
    ),
    *(
        ("x", "Neutral", [0.0, invalid_logit, 1.0])
        for invalid_logit in (None, NAN, INF, -INF)
    ),
]

REPORTS = [
    *(
        ("long", step, step // 2, 1 / step, 1 + abs(step - 9) / 8, "c")
        for step in range(1, 71)
    ),
    ("mixed", 1, None, 1.0, 0.5, "first"),
    ("mixed", 2, 0, 0.9, 0.5, "tied"),
    ("mixed", 2, 0, 0.9, 0.5, "tied"),
    ("mixed", 3, 1, NAN, 0.1, None),
    ("steps", 1, None, 1.0, INF, "infinite"),
    ("steps", 2, 7, None, NAN, "not a number"),
    ("empty", 1, 0, None, None, "no loss"),
]


def _make_table(column_names: str, rows: list[tuple], **types: pa.DataType) -> pa.Table:
    columns = zip(column_names.split(), zip(*rows, strict=True), strict=True)
    return pa.table(
        {name: pa.array(values, types.get(name)) for name, values in columns}
    )


def _make_line_archive(lines: list[str]) -> pa.Table:
    file_names = ["b 100%+.txt", "007", "a/é=1"]
    rows = [
        (10 * index, file_names[index % 3], line) for index, line in enumerate(lines)
    ]
    return _make_table(
        "line_id file_name line", [(9999, "clean", lines[0]), *reversed(rows)]
    )
