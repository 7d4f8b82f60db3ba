"""Every query and stage on nulls, repeats, extreme texts, clashing columns and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gaugehouse.llm import queries
from gaugehouse.llm.corpus import read_table
from tests.llm.support import SCHEMAS, random_text
from tests.support import create_arrow_table

PER_ROW_QUERIES = [
    queries.sharded_documents,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_languages,
    queries.rule_verdicts,
    queries.near_duplicate_classes,
    queries.benchmark_overlaps,
    queries.personal_data_spans,
    queries.stored_token_ids,
]
STAGES = dict(corpus_pipeline.PIPELINE_STAGES)
CONFLICTING_COLUMNS = (
    "row counts kept rejected base_failed score label features shard slot lane order sketch group "
    "dropped_id component_id text_hash seed spans split range_number found start ids item_id a.b"
).split()
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, random_text(1), "en", "host", 1),
    (0, None, "en", "host", 7),
    (1, "", None, "", 0),
    (2, " \n\t\0", "en", None, None),
    (3, "x" * 100_000, "en", "host", 1),
    (4, random_text(2, 150_000), "de", "long", 1),
    *[(5, random_text(3), "en", "twice", 1)] * 2,
    (6, random_text(3), "en", None, 1),
    (-(2**63), f"{random_text(4)} made.up@example.org", "fr", "other", 1),
    (2**63 - 1, random_text(5), "fr", "other", 1),
]
INPUT_TABLES = {
    "documents": EDGE_CASE_ROWS,
    "labels": [
        (None, 1, 1),
        (1, 0, None),
        (3, 0, 1),
        (4, 1, 0),
        (4, 1, 0),
        (5, 0, 1),
        (5, 1, 0),
    ],
    "benchmark": [(None, random_text(5)), (1, None), (2, ""), (2, "")],
}


def run_stages_and_queries(spark, folder):
    def rows_of(name):
        if name in STAGES:
            return STAGES[name](
                spark, read_table(spark, folder, "documents"), folder
            ).collect()
        return getattr(queries, name)(spark, folder).collect()

    with ThreadPoolExecutor(4) as pool:
        names = [*STAGES, *(query.__name__ for query in PER_ROW_QUERIES)]
        return {name: pool.submit(rows_of, name) for name in names}


@pytest.fixture(scope="module")
def on_odd_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in INPUT_TABLES.items():
        table = create_arrow_table(rows, SCHEMAS[name])
        for extra in CONFLICTING_COLUMNS:
            if extra not in table.column_names:
                table = table.append_column(extra, pa.array(["extra"] * len(rows)))
        pq.write_table(table, folder / f"{name}.parquet")
    return run_stages_and_queries(spark, str(folder))


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(create_arrow_table([], schema), folder / f"{name}.parquet")
    return run_stages_and_queries(spark, str(folder))


@pytest.mark.parametrize(
    "name", [*STAGES, *(query.__name__ for query in PER_ROW_QUERIES)]
)
def test_empty_tables_give_no_rows(on_no_rows, name):
    assert on_no_rows[name].result() == []


@pytest.mark.parametrize("name", [query.__name__ for query in PER_ROW_QUERIES])
def test_every_row_gets_one_result(on_odd_rows, name):
    rows = on_odd_rows[name].result()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        "extra" not in tuple(row) and 0 <= row.asDict().get("score", 0) <= 1
        for row in rows
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("sharded_documents", {"size": 8, "text_crc32": 0}),
        ("document_languages", {"lang_pred": "und", "score": 0}),
        ("rule_verdicts", {"n_words": 0, "base_failed": True, "kept": False}),
        ("near_duplicate_classes", {"n_shingles": 0, "kept": True}),
        ("benchmark_overlaps", {"contaminated": False, "overlap_chars": 0}),
        ("personal_data_spans", {"n_email": 0, "spans": ""}),
        ("stored_token_ids", {"n_tokens": 1}),
        ("packing", {"length": 1, "doc_tokens": 1}),
    ],
)
def test_null_and_empty_texts_are_alike(on_odd_rows, name, expected):
    rows = [row for row in on_odd_rows[name].result() if row.doc_id in (0, 1)]
    assert [{column: row[column] for column in expected} for row in rows] == [
        expected
    ] * 2


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("quality_rules", [None, None, 0, 1, 2, 3]),
        ("near_duplicates", [5, 6]),
        ("decontamination", [2**63 - 1]),
        ("pii", []),
    ],
)
def test_stages_drop_what_they_should_and_keep_all_columns(on_odd_rows, stage, dropped):
    rows = on_odd_rows[stage].result()
    assert Counter([row.doc_id for row in rows] + dropped) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(row[5:] == ("extra",) * len(CONFLICTING_COLUMNS) for row in rows)
