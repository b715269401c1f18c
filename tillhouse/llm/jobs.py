"""Jobs that take ``(spark, data_dir)`` and run a corpus operator over a whole table.

Jobs output digests instead of large text and id columns, so that two runs are cheap to compare.
"""

import hashlib
import html
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillhouse.llm import search, secrets, toxicity
from tillhouse.llm.batches import arrow_schema
from tillhouse.llm.chat import format_conversations, parse_tagged
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.likelihood import score_likelihood
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.near_duplicates import Similarity, find_near_duplicates
from tillhouse.llm.packing import pack_by_retrieval
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.repetition import score_repetition

SOURCE_WEIGHTS = (5, 2, 1)

_CHAT_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return each piece's position."""
    return with_checksums(pack_by_retrieval(_read_texts(spark, data_dir))).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Insert ``ids_crc32``, the CRC-32 of each packed piece's ids, before the ``ids`` column."""
    ids_index = pieces.columns.index("ids")
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *pieces.columns[:ids_index], checksum, *pieces.columns[ids_index:]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and count words removed per document."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count, cycling the weights 5, 2, 1 over the sources."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model trained on 6/7 of the corpus."""
    return score_likelihood(_read_texts(spark, data_dir), held_out=in_fold(7, 2))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and tokens in each document."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short or repetitive to train on, and list the failed checks."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    exceeded = array_join("exceeded", ",").alias("exceeded")
    scored = score_repetition(_read_texts(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", exceeded)


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations, then hash the turns and the loss spans parsed back from the output."""
    formatted = format_conversations(turns, **options)
    multipart = formatted.filter("parts > 1").repartition("conv_id")
    ordered = formatted.filter("parts = 1").union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    schema = arrow_schema(_CHAT_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 2**12)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return ordered.mapInArrow(digest_partition, _CHAT_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    """Hash a conversation incrementally, holding one part at a time. Parts must be in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    remainder = ""
    for part in parts:
        # A turn's closing tag may be in the next part.
        complete, tag, remainder = (remainder + part["text"]).rpartition("</turn>\n")
        rendered, turns = part["text"], parse_tagged(complete + tag)
        loss_spans = [
            slice(turn["text_start"], turn["text_end"])
            for turn in part["turns"]
            if turn["loss"]
        ]
        loss_text = "".join(html.unescape(rendered[span]) for span in loss_spans)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(rendered)
        totals["rewrites_history"] |= part["rewrites_history"]
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **hashes}


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five vectors by inner product for each vector whose id is divisible by 50."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    return search.top_k_by_inner_product(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the labels in ``data_dir``, holding out a quarter for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~in_fold(4, 2)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    documents = _read_texts(spark, data_dir)
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(documents, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted"
    )
