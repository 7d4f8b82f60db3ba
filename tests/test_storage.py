"""Tests for table storage, the landing zone, seeds and temporary storage."""

import os
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, date_format, lit, raise_error, upper, when

from gaugehouse.errors import ConcurrentWriteError, SchemaMismatchError
from gaugehouse.plans.lookups import load_seeds, read_lookup
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.sources.landing import read_csv
from gaugehouse.sources.table import Layout, Table
from tests.support import assert_rows_equal, collect_multiset, create_df, jan_date

SCHEMA = "day date, note string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"), Layout(SCHEMA, "day", numbered=True))
    table.append(
        create_df(spark, [(jan_date(1), "a"), (jan_date(2), "b"), (None, "c")], SCHEMA)
    )
    return table


def test_unwritten_table_is_empty_if_declared_and_raises_otherwise(warehouse):
    fact_table = warehouse.table("warehouse.daily_fact")
    assert (
        fact_table.exists(),
        fact_table.latest_day(),
        fact_table.read().count(),
    ) == (False, None, 0)
    with pytest.raises(FileNotFoundError):
        warehouse.read("warehouse.misspelt")


def test_append_preserves_existing_rows_and_assigns_unique_ids(spark, table):
    before = collect_multiset(table.read())
    written_dates = table.append(
        create_df(
            spark, [("d", jan_date(2)), ("d", jan_date(2))], "NOTE string, day date"
        )
    )

    after = collect_multiset(table.read())
    assert written_dates == {jan_date(2)} and before < after
    assert len({row[0] for row in after}) == 5
    assert (table.days(), table.latest_day()) == (
        {None, jan_date(1), jan_date(2)},
        jan_date(2),
    )
    assert_rows_equal(table.read([None, jan_date(1)]), "note", [("a",), ("c",)])


def test_partition_overwrite_preserves_other_partitions_and_never_reuses_ids(
    spark, table
):
    used_ids = collect_multiset(table.read(), "id")
    table.replace_days(create_df(spark, [(jan_date(2), "new")], SCHEMA), days=[None])
    assert_rows_equal(
        table.read(), "day note", [(jan_date(1), "a"), (jan_date(2), "new")]
    )
    assert not collect_multiset(table.read([jan_date(2)]), "id") & used_ids


def test_table_can_be_overwritten_from_itself(table):
    table.overwrite(
        table.read().filter("note != 'a'").withColumn("note", upper("note"))
    )
    assert_rows_equal(table.read(), "note", [("B",), ("C",)])


@pytest.mark.parametrize(
    "schema, complaint",
    [
        ("day date, note string, snow string", "added snow"),
        ("day date", "missing note"),
        ("day date, note int", "retyped note"),
    ],
)
def test_append_rejects_schema_mismatch(spark, table, schema, complaint):
    before = collect_multiset(table.read())
    with pytest.raises(SchemaMismatchError, match=complaint):
        table.append(create_df(spark, [(jan_date(3),)], schema))
    assert collect_multiset(table.read()) == before


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table):
    before = collect_multiset(table.read())
    failing_col = (
        when(col("id") == 7, raise_error("disk full")).otherwise("x").alias("note")
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(8).select(lit(jan_date(3)).alias("day"), failing_col),
            {"run": 1},
        )
    assert collect_multiset(table.read()) == before and table.progress("run") is None


def test_uncommitted_data_is_not_visible(spark, table, monkeypatch):
    def fail_rename(*_):
        raise InterruptedError

    before = collect_multiset(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("gaugehouse.files.Folder.rename", fail_rename)
        table.append(create_df(spark, [(jan_date(3), "lost")], SCHEMA))
    assert collect_multiset(table.read()) == before
    assert len(table.unused_folders()) == 1


def test_overwritten_partitions_are_listed_as_unused(spark, table):
    table.replace_days(create_df(spark, [(jan_date(2), "new")], SCHEMA))
    assert [os.path.basename(path) for path in table.unused_folders()] == [
        "day=2024-01-02"
    ]


def test_concurrent_write_fails_for_second_committer(
    spark, table, tmp_path, monkeypatch
):
    other_writer = Table(spark, str(tmp_path / "notes"), table.layout)
    original_save = table._save

    def save_after_concurrent_append(*args):
        other_writer.append(create_df(spark, [(jan_date(3), "first")], SCHEMA))
        return original_save(*args)

    monkeypatch.setattr(table, "_save", save_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(create_df(spark, [(jan_date(3), "second")], SCHEMA))
    assert_rows_equal(table.read([jan_date(3)]), "note", [("first",)])


def test_progress_persists_across_commits(spark, table):
    empty_df = create_df(spark, [], SCHEMA)
    table.append(empty_df, {"early": "kept"})
    for batch_id in range(5):
        table.append(empty_df, {"batch": batch_id})
        assert (table.progress("early"), table.progress("batch")) == ("kept", batch_id)


def test_supports_inline_view_and_table_materializations(spark, warehouse):
    df = create_df(spark, [("1",)], "`Pressure.Local(hPa)` string")
    for materialization in ("inline", "view", "table", "table"):
        assert collect_multiset(
            warehouse.materialize(df, "published.pressure", materialization)
        ) == {("1",): 1}
    assert (
        spark.table("pressure").columns == warehouse.read("published.pressure").columns
    )
    with pytest.raises(ValueError):
        warehouse.materialize(df, "published.pressure", "index")


def test_extract_round_trip_preserves_text(spark, warehouse):
    # Synthetic strings covering CSV edge cases.
    texts = [
        "007",
        " pad ",
        "a,b",
        'say "hi"',
        '"',
        "null",
        "北",
        "a\nb",
        "a\r\nb",
        "#x",
        "\\",
        " ",
    ]
    schema = "first string, second string"
    warehouse.landing.put(
        create_df(spark, [(t, t) for t in [*texts, "", None]], schema), "t.csv"
    )
    expected = [(text, text) for text in [*texts, None, None]]
    assert_rows_equal(warehouse.landing.read("t.csv", schema), "first second", expected)


def test_reexporting_a_date_overwrites_only_its_extract(spark, warehouse):
    landing = warehouse.landing
    filename_col = date_format("day", "'notes-'yyyyMMdd'.csv'")
    landing.put_each(
        create_df(
            spark, [(jan_date(1), "a"), (jan_date(2), "b"), (jan_date(2), "b")], SCHEMA
        ),
        filename_col,
    )
    landing.put_each(create_df(spark, [(jan_date(2), "c")], SCHEMA), filename_col)
    assert_rows_equal(
        landing.read_each(landing.names(), SCHEMA),
        "extract_name day note",
        [
            ("notes-20240101.csv", jan_date(1), "a"),
            ("notes-20240102.csv", jan_date(2), "c"),
        ],
    )


def test_read_csv_maps_columns_by_position_and_fails_on_malformed_records(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text("note,day\n20240229,x\n")
    (tmp_path / "bad.csv").write_text("day,note\n20240229,x,surplus\n")
    valid_df = read_csv(
        spark, str(tmp_path / "good.csv"), SCHEMA, date_format="yyyyMMdd"
    )
    assert_rows_equal(valid_df, "day note", [(date(2024, 2, 29), "x")])
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(
            spark, str(tmp_path / "bad.csv"), SCHEMA, date_format="yyyyMMdd"
        ).collect()


def test_loading_seed_overwrites_entire_lookup_table(warehouse, tmp_path):
    for text in ("code,name\n99,Old\n", 'code,name\n07,"Hills, Lakes"\n,\n'):
        (tmp_path / "province_names.csv").write_text(text, encoding="utf-8-sig")
        load_seeds(warehouse, str(tmp_path), ["province_names"])
    lookup_df = read_lookup(warehouse, str(tmp_path), "province_names")
    assert_rows_equal(
        lookup_df, "province_code province_name", [("07", "Hills, Lakes"), (None, None)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:")
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        f"{checkpoint_dir.rstrip('/')}/gaugehouse-" in path for path in files
    )


def test_dataframe_over_broadcast_limit_is_fully_materialized(spark):
    small_df, large_df = (
        broadcast_if_small(spark.range(size), limit=3) for size in (3, 10)
    )
    assert (small_df.count(), bool(small_df.inputFiles())) == (3, False)
    assert (large_df.count(), bool(large_df.inputFiles())) == (10, True)


def test_old_commit_files_may_be_expired(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for i in range(3):
        table.append(spark.range(i, i + 1))
    for commit_file in sorted(tmp_path.glob("commits/*.json"))[:-1]:
        commit_file.unlink()
    table.append(spark.range(3, 4))
    assert table.exists() and sorted(row.id for row in table.read().collect()) == [
        0,
        1,
        2,
        3,
    ]
