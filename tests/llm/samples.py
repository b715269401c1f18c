"""Small synthetic corpora and shared test helpers."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, sample_dir

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "anchor copies count draw first held_out kept n_chars names node rate row row_hash rows score "
    "shard size spans start tokens"
).split()


def random_text(
    seed: int | str, num_words: int, vocabulary: int = 10**6, stem: str = "w"
) -> str:
    rng = Random(seed)
    return " ".join(f"{stem}{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "É é É 😀 \x00 \x1c it's\r\n\r\n  two   spaces, <|endoftext|> end. "),
    (9006, random_text("long", 170_000)),
    (9007, "x" * 20_000),
    (9008, random_text("twice", 80)),
    (9008, random_text("twice", 80)),
    (9009, random_text("one text", 70)),
    (9009, random_text("another under the same id", 70)),
    (None, random_text("twice", 80)),
    (None, None),
    (-(2**63), random_text("ends", 60)),
    (2**63 - 1, random_text("ends", 60).upper()),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], **extra_fields: str
) -> DataFrame:
    """Build a multi-partition (doc_id, text, ...) DataFrame with conflicting columns added."""
    df = make_df(
        spark, rows, doc_id="bigint", text="string", **extra_fields
    ).repartition(3)
    return df.withColumns({name: lit(7) for name in CONFLICTING_COLUMNS})


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_rows_equal(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    actual = Counter(map(tuple, result_df.collect()))
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"extra {actual - expected!s:.400}, missing {expected - actual!s:.400}"
