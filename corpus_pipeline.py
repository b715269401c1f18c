"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns,
regardless of column names or null values. Every stage processes long texts without truncation
and returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_by_retrieval
from tillhouse.llm.secrets import redact_secrets
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.operators.frames import materialize
from tillhouse.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar model trained on the labels in ``sf_dir``.

    Null or empty text has no toxic clauses. Duplicate rows are scored independently, and a score
    equal to the threshold counts as toxic. Without labels, the model uses its default lexicon and
    weights.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    The smallest id is kept, and identical rows collapse to one. Rows with no words or a null id
    belong to no group and are always kept.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens with a placeholder without dropping any documents.

    ``n_chars`` is updated when the text changes. Null and empty texts are unchanged, overlapping
    secrets merge into one placeholder, and duplicate rows are redacted independently.
    """
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three copies) to match the target source weights.

    Copies keep their id. Null is treated as a separate source, null or empty text has zero weight,
    and duplicate rows get the same number of copies. Ties are broken by hash, so the result is
    deterministic.
    """
    return mix_documents(docs, jobs.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and pack them into 2,048-token sequences.

    Copies of a document are packed independently, in separate sequences where possible. Null or
    empty text yields only the end-of-text token, and ties between neighbours go to the smaller id.
    """
    return jobs.with_checksums(pack_by_retrieval(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
