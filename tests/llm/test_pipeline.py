"""End-to-end pipeline test on a synthetic corpus with a test case for each stage."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    SCHEMAS,
    replace_random_words,
    random_text,
    encode_with_end_token,
)
from tests.support import create_arrow_table


def test_packed_sequences_reflect_all_filtering_and_redaction(spark, tmp_path):
    original = random_text(1, 300)
    benchmark_item = random_text(2, 30)
    clean_texts = {
        doc_id: random_text(doc_id, 40 * doc_id) for doc_id in range(10, 30)
    } | {2: original}
    dirty_texts = {
        0: "too short",
        1: "again " * 50,
        3: original,
        4: replace_random_words(original, 1, 2),
        5: f"{random_text(3)} {replace_random_words(benchmark_item, 2, 2)}",
        6: f"{random_text(4)} made.up@example.org",
    }
    rows = [
        (doc_id, text, "en", "host", len(text))
        for doc_id, text in (dirty_texts | clean_texts).items()
    ]
    for name, table_rows in (("documents", rows), ("benchmark", [(0, benchmark_item)])):
        pq.write_table(
            create_arrow_table(table_rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )

    tokens_by_doc = defaultdict(list)
    for segment in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()

    expected_texts = clean_texts | {6: f"{random_text(4)} [EMAIL]"}
    assert tokens_by_doc == {
        doc_id: encode_with_end_token("word_bpe_49k.json", text, 1)
        for doc_id, text in expected_texts.items()
    }
