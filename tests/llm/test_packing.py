"""Test that packing emits each token exactly once and fills sequences with related documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import sample_dir
from tillhouse.llm import bm25, jobs, tokenizing
from tillhouse.llm.batches import to_binary_array
from tillhouse.llm.packing import pack_by_retrieval
from tillhouse.llm.tokenizing import Encoder, vocabulary_path

TEXT_FRAGMENTS = [*" \n\t.,'!s1é😀 \u0085 \x1c", "  ", "the", "'ll", "<|endoftext|>"]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


def group_by_sequence(pieces: list) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@settings(deadline=None, max_examples=300)
@given(texts=strategies.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
        ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_bm25_scores_use_global_corpus_statistics(spark):
    texts = [random_text(seed, 10 + 7 * seed, vocabulary=40) for seed in range(12)]
    statistics = bm25.compute_corpus_statistics(
        make_documents_df(spark, list(enumerate(texts)))
    )
    postings = bm25.TermCounts([t.encode() for t in texts[:5]]).postings(
        statistics.mean_length
    )
    index = bm25.InvertedIndex(to_binary_array(*postings).to_pylist(), statistics.idf)

    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term: str, tf: Counter) -> float:
        doc_freq = sum(term in counts for counts in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    expected = [
        sum(score_term(term, tf) for term in term_freqs[2]) for tf in term_freqs[:5]
    ]
    assert index.scores(2) == pytest.approx(expected, rel=1e-3)


def test_edge_case_rows_round_trip_through_packing(spread_spark, ids_of):
    packed_df = pack_by_retrieval(
        make_documents_df(spread_spark, EDGE_CASE_ROWS), window=500, shard_bytes=50_000
    )
    restored = []
    for sequence in group_by_sequence(packed_df.collect()):
        assert sum(piece.length for piece in sequence) <= 500
        for piece in sequence:
            if piece.start == 0:
                restored.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.start) == (
                restored[-1][0],
                len(restored[-1][2]),
            )
            restored[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter((doc_id, count, *ids) for doc_id, count, ids in restored) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )


def test_groups_similar_documents_and_separates_duplicates(spark):
    rows = [
        (n, random_text(n, 25, vocabulary=30, stem="abcd"[n % 4] * 3))
        for n in range(200)
    ]
    packed_df = pack_by_retrieval(make_documents_df(spark, rows + rows[:8]), window=400)
    sequences = [
        [piece.doc_id for piece in pieces]
        for pieces in group_by_sequence(packed_df.collect())
    ]
    assert len(sequences) > 30
    assert (
        sum(len({doc_id % 4 for doc_id in doc_ids}) > 1 for doc_ids in sequences) <= 6
    )
    assert sum(len(set(doc_ids)) < len(doc_ids) for doc_ids in sequences) <= 1


def test_distributes_duplicate_rows_across_shards(spark):
    packed_df = pack_by_retrieval(
        make_documents_df(spark, [(1, random_text(1, 30))] * 600), shard_bytes=30_000
    )
    shard_counts = Counter(
        piece.sequence_id >> 32 for piece in packed_df.filter("start = 0").collect()
    )
    assert shard_counts.total() == 600 and max(shard_counts.values()) < 120


def test_job_checksums_each_piece_and_minimizes_padding(spark, ids_of):
    pieces = jobs.packed_sequences(spark, sample_dir("sf0.001")).collect()
    ids_by_doc = {
        n: ids_of(text)
        for n, text in read_sample_rows("sf0.001", "documents", "doc_id", "text")
    }
    for piece in pieces:
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(group_by_sequence(pieces)) == math.ceil(total_tokens / 2048)


def test_empty_input_returns_no_pieces(spark):
    assert pack_by_retrieval(make_documents_df(spark, [])).collect() == []
