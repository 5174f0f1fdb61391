"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.build import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo be da ün ça".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  leading and   trailing  ",
    "It's we'LL they're 'tis ''s o'clock'd",
    "ÄÖÜ ß İstanbul ﬁ e\u0301 \u00a0\u00a0x \u3000y \u2028",
    "日本語のテキスト 😀😀 \U000323b0a",
    "nul\x00byte \x0b\x0c\x1c\x85 12,345.6",
    "<|endoftext|> <s></s> a▁b ▁",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words, some frequent and most rare."""
    rng = random.Random(seed)

    def make_word() -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        return word + rng.choice(["", "", "", "", "", "", "", ",", "."])

    return " ".join(make_word() for _ in range(words))


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]
