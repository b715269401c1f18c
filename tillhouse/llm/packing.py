"""Sequence packing that fills each training sequence with documents lexically similar to its seed.

Packing related documents together improves long-context utilisation (Staniszewski et al., 2023).
The corpus is partitioned by topic into fixed-size shards. Each shard holds its documents and their
part of the BM25 index, so it can track unused documents without coordinating with other tasks.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillhouse.llm.batches import (
    arrow_schema,
    to_binary_array,
    broadcast_with_code,
    iter_text_slices,
)
from tillhouse.llm.bm25 import (
    CorpusStatistics,
    InvertedIndex,
    TermCounts,
    compute_corpus_statistics,
)
from tillhouse.llm.corpus import doc_id, row_hash, text_bytes
from tillhouse.llm.tokenizing import Encoder, vocabulary_path
from tillhouse.llm.words import lengths_to_offsets, mix64

_INDEXED_SCHEMA = (
    "shard bigint, doc_id bigint, row_hash bigint, ids binary, postings binary"
)
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, seed_score double"
)
_ENCODE_BATCH_BYTES = 2**22


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``window`` tokens.

    Each sequence starts with a seed document, followed by the shard's unused documents ranked by
    BM25 score against the seed's terms. Duplicates of a text already in the sequence rank last. A
    document that does not fit is split, and its remainder seeds the next sequence. Each shard
    holds about ``shard_bytes`` of text, and only its last sequence needs padding.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the last being the EOS token ``end_id``; ``ids`` as little-endian
    uint32 values; ``sequence_id``, unique but not consecutive; ``offset`` in the sequence; and
    ``seed_score``, which is null for the seed. The tokenizer file is read on the driver.

    A null or empty text encodes to just ``end_id``, and a long one spans several sequences. Every
    row is packed, including duplicates and rows with a null id. Ties go to the smaller id. Other
    columns are ignored, and empty input produces empty output.
    """
    encoder = Encoder(tokenizer_path or vocabulary_path("byte_bpe_50k.json"))
    statistics = compute_corpus_statistics(documents)
    idf = documents.sparkSession.sparkContext.broadcast(statistics.idf)
    schema = arrow_schema(_PIECE_SCHEMA)
    id_type = encoder.id_type

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
        doc_ids = shard["doc_id"].to_pylist()
        tokens = [np.frombuffer(ids, id_type) for ids in shard["ids"].to_pylist()]
        index = InvertedIndex(shard["postings"].to_pylist(), idf.value)
        first_sequence_id = shard["shard"][0].as_py() << 32
        token_counts = [len(ids) for ids in tokens]
        text_hashes = shard["row_hash"].to_numpy()
        pieces, shard_offset = [], 0
        for doc_index, start, length, score in _fill_windows(
            index, token_counts, text_hashes, window
        ):
            ids = tokens[doc_index][start : start + length].astype("<u4").tobytes()
            position = (
                first_sequence_id + shard_offset // window,
                shard_offset % window,
            )
            pieces.append(
                (
                    doc_ids[doc_index],
                    start,
                    length,
                    ids,
                    token_counts[doc_index],
                    *position,
                    score,
                )
            )
            shard_offset += length
        return pa.table(list(map(list, zip(*pieces))), schema=schema)

    indexed = _assign_shards(documents, statistics, encoder, end_id, shard_bytes)
    return indexed.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def _assign_shards(
    documents: DataFrame,
    statistics: CorpusStatistics,
    encoder: Encoder,
    end_id: int,
    shard_bytes: int,
) -> DataFrame:
    """Compute each row's token ids, postings and shard.

    Each topic gets a contiguous range proportional to its size in bytes, and the combined range is
    split into equal shards. Rows are hashed to a position within their topic's range, so a large
    topic or group of duplicates is distributed across many shards.
    """
    spark = documents.sparkSession
    schema = arrow_schema(_INDEXED_SCHEMA)
    topic_offsets = lengths_to_offsets(statistics.topic_bytes)
    n_shards = -(-topic_offsets[-1] // shard_bytes)
    topic_bounds = spark.sparkContext.broadcast(
        topic_offsets * (n_shards / max(topic_offsets[-1], 1))
    )
    broadcast_encoder = broadcast_with_code(spark, encoder)
    mean_length = statistics.mean_length

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
                rows = batch[row_slice]
                texts = rows["text"].to_pylist()
                ids, offsets = broadcast_encoder.value.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                term_counts = TermCounts(texts)
                low = topic_bounds.value[term_counts.topics]
                high = topic_bounds.value[term_counts.topics + 1]
                positions = low + (high - low) * _to_unit_interval(
                    rows["draw"].to_pylist(), hash_counts
                )
                columns = {
                    "shard": positions.astype(np.int64),
                    "doc_id": rows["doc_id"],
                    "row_hash": rows["row_hash"],
                    "ids": to_binary_array(
                        ids_with_eos, offsets + np.arange(len(offsets))
                    ),
                    "postings": to_binary_array(*term_counts.postings(mean_length)),
                }
                yield pa.RecordBatch.from_pydict(columns, schema)

    rows = documents.select(doc_id(), row_hash(), text_bytes())
    hashed_rows = rows.withColumn("draw", xxhash64("doc_id", "row_hash"))
    return hashed_rows.mapInArrow(index_rows, _INDEXED_SCHEMA)


def _to_unit_interval(key_hashes: Sequence[int], hash_counts: Counter) -> np.ndarray:
    """Map each hash to [0, 1), salting duplicates so they differ regardless of row order."""
    salted_hashes = []
    for key_hash in key_hashes:
        salted_hashes.append((key_hash + hash_counts[key_hash]) % 2**64)
        hash_counts[key_hash] += 1
    return (mix64(np.array(salted_hashes, np.uint64)) >> np.uint64(32)) / 2**32


def _fill_windows(
    index: InvertedIndex,
    token_counts: Sequence[int],
    text_hashes: np.ndarray,
    window: int,
) -> Iterator[tuple[int, int, int, float | None]]:
    """Yield (document index, start, length, score) for each piece, in sequence order."""
    unused = np.ones(len(token_counts), bool)
    doc_index, start = 0, token_counts[0]
    while start < token_counts[doc_index] or unused.any():
        if start == token_counts[doc_index]:
            doc_index, start = int(unused.argmax()), 0
            unused[doc_index] = False
        length = min(window, token_counts[doc_index] - start)
        yield doc_index, start, length, None
        start, remaining = start + length, window - length
        if not remaining:
            continue
        scores = index.scores(doc_index)
        priority = scores.copy()
        while remaining and unused.any():
            priority[text_hashes == text_hashes[doc_index]] = -1
            doc_index = int(np.where(unused, priority, -np.inf).argmax())
            unused[doc_index] = False
            start = min(remaining, token_counts[doc_index])
            yield doc_index, 0, start, float(scores[doc_index])
            remaining -= start
