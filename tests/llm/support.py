"""Helpers for building small test corpora. All text is synthetic, including the corrupted text."""

import random

import pyarrow.parquet as pq

from stillhere.session import create_small_dataframe

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [
    onset + rime
    for onset in "bdfghklmnprstvz"
    for rime in ("a", "e", "i", "o", "u", "en", "ar", "é")
]
_STOP_WORDS = "the of and to a in is that it for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  two",
    "  leading and trailing  \r\n",
    "nul\x00byte \x1c\x85\xa0 are not spaces",
    "ÉCOLE İstanbul ß ſ K é \U0001f600 梦想 ▁mark▁ �",
    "<s> </s> <unk> <0x0A> # * $ % & | < >",
    "x" * 5000,
]


def generate_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(count)
    ]


def prose(seed, count: int = 100) -> str:
    return " ".join(generate_words(seed, count))


def apply_random_edits(words: list[str], interval: int, seed=0) -> list[str]:
    """Apply one random substitution, deletion or insertion every ``interval`` words."""
    rng, result = random.Random(seed), []
    for position, word in enumerate(words):
        new_word = f"new{rng.randrange(10**9)}"
        result += (
            rng.choice([[new_word], [], [new_word, word]])
            if position % interval == interval // 2
            else [word]
        )
    return result


def make_docs_df(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) pairs, or from plain texts with their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, rows, DOCS_SCHEMA).repartition(partitions)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]
