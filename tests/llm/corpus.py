"""Small test corpora. All texts, words and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! ...",
    "a\x00b \x1c c\x1f",
    "It's  WE'LL\n\n\n two,three.  'd",
    "no\u00a0break \u00a0 thin\u2009space\u3000wide \u0085\n next \u2028",
    "cafe\u0301 \u0301 İstanbul ΟΔΟΣ straße",
    "日本語の文章です。 漢字 😀😀 🇫🇷",
    "a\n\n<|endoftext|> b<|startoftext|><|endoftext|>. <|ENDOFTEXT|>",
    "y" * 3000,
]
# Column names that the operators use internally, plus names that need quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "count",
        "size",
        "rank",
        "value",
        "set",
        "kept",
        "block",
        "position",
        "fingerprints",
    ),
    *(
        "shard",
        "tile",
        "_salt",
        "_cut",
        "_row",
        "_range",
        "_passenger_0",
        "a.b",
        "two words",
    ),
)


def words(count: int, seed: object, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(syllables: str, word_count: int, seed: object) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    return make_df(
        spark, rows, f"doc_id long, text string{extra_ddl and ', ' + extra_ddl}"
    ).repartition(3)


def vectors(
    spark: SparkSession, rows: Iterable[tuple], kind: str = "double"
) -> DataFrame:
    return make_df(spark, rows, f"vec_id long, embedding array<{kind}>").repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    row = df.first()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == name
        for name in COLLIDING_COLUMN_NAMES
        if name not in overwritten_columns
    )
