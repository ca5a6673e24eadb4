"""Helpers to read and write input tables as Python rows, plus a small edge-case dataset.

All accounts, pages and texts here, including the malformed ones, are synthetic test data.
"""

import random
from collections import namedtuple
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postlens.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


@cache
def _read_rows(path: str) -> list:
    table = pq.read_table(path)
    row_type = namedtuple("Row", table.column_names)
    return [row_type(**record) for record in table.to_pylist()]


@dataclass(frozen=True)
class Tables:
    """A directory containing all input tables."""

    dir: str

    def rows(self, table_name: str) -> list:
        return _read_rows(f"{self.dir}/{table_name}.parquet")


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows of the named input table as one Parquet file."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files. Write to one and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, **rows) -> Tables:
    """Write all input tables, leaving any unspecified table empty."""
    for table_name in TABLES:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return Tables(str(folder))


def make_history_row(
    account_id: int, post_date: str | date | None, delay: int = 1
) -> tuple:
    """Build a posting history row that arrives `delay` days after its post date."""
    post_date = (
        date.fromisoformat(post_date) if isinstance(post_date, str) else post_date
    )
    arrival_date = max(post_date or date.min, date(2018, 1, 1)) + timedelta(days=delay)
    return account_id, post_date, datetime.combine(arrival_date, time(23, 59, 59))


def _generate_accounts(rng: random.Random) -> tuple[list, list]:
    influencers = [
        (1, ["en", "cs"], ["Technology", "Travel"], 30),
        (2, ["en", "en"], ["Technology", "Technology"], None),
        (3, ["EN", "en "], ["technology", "Technology "], -1),
        (4, [None, ""], [None, "", "Hobbies and activities"], 1990),
        (5, [], [], 0),
        (6, None, None, None),
        (7, ["en"], ["", None, None], 118),
        # These two interests sort differently by code point than by UTF-16 code unit.
        (8, ["ja"], ["～"], 20),
        (9, ["ja"], ["\U0001f600"], 21),
        (10, ["en"], ['it\'s \\ "odd"'], 40),
        (11, ["en"], ["Technology"], 25),
        (12, ["de"], ["Unposted"], 25),
        (-13, ["en"], ["Technology"], 33),
        (2**62 + 1, ["en"], ["Technology", None], 50),
    ]
    history = [
        *(
            make_history_row(1, day)
            for day in ("2018-07-01", "2018-07-30", "2018-07-31", "2018-08-01")
        ),
        make_history_row(2, "2018-06-30", delay=45),
        make_history_row(2, "2018-07-31", delay=2),
        make_history_row(3, "2018-07-25"),
        make_history_row(4, "1970-01-01"),
        make_history_row(5, None),
        make_history_row(6, "2018-08-01"),
        *(
            make_history_row(7, day)
            for day in ("2017-12-31", "2018-08-02", "2019-01-01", None)
        ),
        *(make_history_row(account_id, "2018-02-01") for account_id in (8, 9, 10)),
        make_history_row(10, "2018-01-31"),
        *[make_history_row(11, "2018-07-02")] * 3,
        make_history_row(-13, "2018-05-31"),
        make_history_row(2**62 + 1, "2018-07-31"),
        *(make_history_row(999, day) for day in ("2018-07-15", "2018-08-01", None)),
    ]
    interests = ["Technology", "Travel", "Cooking", "Hobbies and activities"]
    for account_id in range(100, 160):
        languages = rng.sample(["en", "de", "cs"], rng.randint(1, 2))
        influencers.append(
            (account_id, languages, rng.sample(interests, rng.randint(1, 3)), 30)
        )
        post_rate = rng.choice([0.03, 0.2, 0.8])
        days = [
            date(2018, 8, 1) - timedelta(days=days_ago)
            for days_ago in range(36)
            if rng.random() < post_rate
        ]
        history += [
            make_history_row(account_id, day, rng.choice([1, 1, 1, 9])) for day in days
        ]
    # Hot key: duplicates from one bot account make up a third of the rows.
    history += [make_history_row(100, "2018-07-20")] * (len(history) // 2)
    rng.shuffle(history)
    return influencers, history


EDGE_CASE_MESSAGES = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "?!...",
    "The AND the",
    "  leading and  inner   runs of spaces, trailing ones too   ",
    "kept" + " " * 12 + "bygaps",
    "no break spaces　do\u0085not cut",
    "café café CAFÉ Straße ŘEKA Море \U0001f389 #tag https://x.example/a?b=1",
    '"the" the, (the) it\'s back\\slash a|b <c> - & new NEW today;',
    "line\nbreaks\r\nand\ttabs\x0band\x0cfeeds one two three four five\n",
    "ひらがなカタカナ漢字。句読点、",
    "～ \U0001f600",
    " ".join(f"w{index % 40}" for index in range(3000)) + " lastword",
]

_WORDS_BY_LANGUAGE = {
    "en": "match goal team coach league season striker the and of".split(),
    "de": "mükeit staurt schei pfaudi zuwäch schürt dihu".split(),
    "ru": "зым рой стя дёли реть кудим мють".split(),
}


def _texts(rng: random.Random) -> tuple[list, list, list]:
    pages = [
        (1, "One", "Sport", "en", 10**10),
        (2, "Two", None, "en", None),
        (3, None, "News", "de", 5),
        (4, "Four", "News", "ru", 0),
        (5, "Five", "Food", None, 7),
        (6, "Six", "Food", "EN", 7),
        (7, "No posts", "Food", "cs", 1),
    ]
    language_by_page = {1: "en", 2: "en", 3: "de", 4: "ru", 5: "de", 6: "en", 99: "ru"}
    page_messages = [
        (rng.choice([1, 2, 99]), message) for message in EDGE_CASE_MESSAGES
    ]
    for page_id in rng.choices(list(language_by_page), k=90):
        page_messages.append(
            (
                page_id,
                " ".join(
                    rng.choices(
                        _WORDS_BY_LANGUAGE[language_by_page[page_id]],
                        k=rng.randint(6, 25),
                    )
                ),
            )
        )
    # Add an uppercased duplicate of the last message under another ID and page.
    page_messages.append((3, page_messages[-1][1].upper()))

    timestamps = [
        None,
        datetime(2018, 3, 1),
        datetime(2018, 6, 30, 23, 59, 59),
        datetime(2018, 7, 1),
    ]
    posts = [
        (2**40 + index, page_id, None, message, rng.choice(timestamps))
        for index, (page_id, message) in enumerate(page_messages)
    ]
    # Duplicates of one post make up a third of the rows.
    posts += [(5, 1, "One", " ".join(_WORDS_BY_LANGUAGE["en"] * 2), timestamps[1])] * (
        len(posts) // 2
    ) + posts[:2]
    rng.shuffle(posts)
    corpus = [
        (2**41 - index, page_id, message)
        for index, (page_id, message) in enumerate(page_messages)
    ]
    return pages, posts, [*corpus, (1, 50, None), (2, 51, "the and")]


def make_edge_case_rows() -> dict[str, list]:
    """Build rows for every table, covering nulls, duplicates, hot keys, bad dates and unusual text."""
    rng = random.Random(7)
    influencers, history = _generate_accounts(rng)
    pages, posts, corpus = _texts(rng)
    standard_stop_words = [
        (word, "standard") for word in ("the", "and", "of", "it's", "too")
    ]
    return {
        "influencers": influencers,
        "posting_history": history,
        "fan_pages": pages,
        "page_posts": posts,
        "topic_corpus": corpus,
        "stop_words": standard_stop_words
        + [(word, "extra") for word in ("new", "team", "-", "&")],
    }


def make_uniform_rows() -> dict[str, list]:
    """Build a degenerate dataset with a single account and one repeated message."""
    message = "a b c d e f g h i j"
    return {
        "influencers": [(1, None, None, None)],
        "posting_history": [
            make_history_row(1, "2018-07-31"),
            make_history_row(1, "2018-08-01"),
        ],
        "fan_pages": [(1, None, None, None, None)],
        "page_posts": [
            (post_id, 1, None, message, datetime(2018, 1, 1)) for post_id in (1, 1, 2)
        ],
        "topic_corpus": [(entry_id, 1, message) for entry_id in (1, 2)],
    }
