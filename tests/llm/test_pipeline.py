"""Test that the packed output reflects every stage. The toxic text and password are synthetic."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import make_arrow_table
from tillhouse.llm.tokenizing import vocabulary_path

pytestmark = pytest.mark.filterwarnings("error:Entropy balancing did not converge")


def write_data_dir(spark, data_dir: Path, rows: list[tuple]) -> str:
    make_documents_df(spark, rows, source="string").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = make_arrow_table([], {"doc_id": "bigint", "toxic": "bigint"})
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_end_to_end(spark, tmp_path):
    rows = [(n, random_text(n, 80), "b") for n in range(100, 160)] + [
        (*row, None) for row in EDGE_CASE_ROWS
    ]
    rows += [
        (1, random_text("kept", 200), "a"),
        (2, apply_random_edits(random_text("kept", 200), 1, edits=1), "a"),
        (3, random_text("twin", 200) + " you idiot", "a"),
        (4, random_text("twin", 200), "a"),
        (5, "login password=madeup123 ok", "a"),
    ]
    packed_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows))
    ids_by_doc = defaultdict(list)
    for piece in (
        packed_df.filter("doc_id BETWEEN 1 AND 5")
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()

    # The smallest source has the highest weight, so it is upsampled to three copies.
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected = {
        1: random_text("kept", 200),
        4: random_text("twin", 200),
        5: "login password=<SECRET> ok",
    }
    assert ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] * 3 for n, text in expected.items()
    }
    assert (
        max(
            size for _, size in packed_df.groupBy("sequence_id").sum("length").collect()
        )
        == 2048
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
