"""Test atomic commits to Parquet tables and schema validation on read."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from clickledger.schemas import EVENTS_SCHEMA, FACTS_SCHEMA, JOBS_SCHEMA, SchemaError
from clickledger.session import scratch_folder
from clickledger.sources import locations, versioned
from clickledger.sources.facts import open_daily_table
from clickledger.sources.merged import MergedTable, additive_rule, upsert_rule
from clickledger.sources.versioned import ConcurrentWriteError, VersionedTable
from clickledger.streaming.runner import AVAILABLE_NOW, run_stream
from tests.support import add_file, assert_same_rows, make_fact, make_df

MONDAY, TUESDAY = "2025-02-24", "2025-02-25"


@pytest.fixture
def path(tmp_path) -> str:
    """Return a path containing Hadoop glob characters."""
    return str(tmp_path / "facts [a]{b}*")


@pytest.fixture
def facts(spark):
    """Return a factory for DataFrames with one fact row per day and the given click count."""
    return lambda clicks, *days: make_df(
        spark, "fact_history", [make_fact(day, clicks=clicks) for day in days]
    )


def read_stored_rows(spark, path) -> list[tuple]:
    rows = locations.read_table(spark, path, FACTS_SCHEMA).collect()
    return sorted((str(row.dates), row.clicks) for row in rows)


def test_date_partitions_are_read_and_replaced_independently(spark, path, facts):
    table = open_daily_table(spark, path)
    assert table.append(facts(1, MONDAY, TUESDAY, None)) == 3
    monday_files = table.read([date.fromisoformat(MONDAY)]).inputFiles()
    table.replace(facts(2, None), [None])
    table.replace_their_days(facts(3, TUESDAY))
    assert read_stored_rows(spark, path) == [(MONDAY, 1), (TUESDAY, 3), ("None", 2)]
    assert table.read([date.fromisoformat(MONDAY)]).inputFiles() == monday_files


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.replace])
def test_failed_write_is_rolled_back(spark, path, facts, write):
    table = open_daily_table(spark, path)
    table.append(facts(1, MONDAY), {"position": 1})
    is_monday = assert_true(col("dates") == MONDAY).isNull()
    with pytest.raises(PySparkException):
        write(
            table, facts(2, MONDAY, TUESDAY).filter(is_monday), progress={"position": 2}
        )
    assert read_stored_rows(spark, path) == [(MONDAY, 1)]
    assert open_daily_table(spark, path).progress == {"position": 1}
    assert len(list(Path(path).iterdir())) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, path, facts):
    table = open_daily_table(spark, path)
    table.append(facts(1, MONDAY))
    snapshot_df = table.read()
    table.replace(facts(2, TUESDAY))
    assert [row.clicks for row in snapshot_df.collect()] == [1]


def test_concurrent_writers_preserve_each_others_rows_and_progress(spark, path, facts):
    first = open_daily_table(spark, path)
    second = open_daily_table(spark, path)
    first.append(facts(1, MONDAY), {"batch": 1})
    second.append(facts(2, MONDAY), {"stream": 1})
    first.replace(facts(3, MONDAY))
    assert read_stored_rows(spark, path) == [(MONDAY, 2), (MONDAY, 3)]
    assert first.progress == {"batch": 1, "stream": 1}


def test_conflicting_commits_are_rejected(spark, path, facts):
    open_daily_table(spark, path).append(facts(1, MONDAY))
    first, second, third = (open_daily_table(spark, path) for _ in range(3))
    first.replace(facts(2, MONDAY), progress={"batch": 1})
    with pytest.raises(ConcurrentWriteError):
        second.append(facts(3, MONDAY), {"batch": 1})
    with pytest.raises(ConcurrentWriteError):
        third.replace(facts(4, MONDAY))
    assert read_stored_rows(spark, path) == [(MONDAY, 2)]


def test_append_matches_columns_by_name_and_enforces_types(spark, path, facts):
    table = open_daily_table(spark, path)
    table.append(facts(1, MONDAY))
    table.append(facts(2, MONDAY).select("clicks", "dates"))
    assert_same_rows(
        table.read().select("clicks", "company_id").collect(), [(1, 7), (2, None)]
    )
    with pytest.raises(SchemaError, match="clicks"):
        table.append(facts(3, MONDAY).withColumn("clicks", lit("many")))


def test_writer_deletes_only_versions_it_wrote_and_replaced(
    spark, path, facts, monkeypatch
):
    monkeypatch.setattr(versioned, "READER_GRACE_SECONDS", 0)
    open_daily_table(spark, path).append(facts(1, MONDAY))
    table = open_daily_table(spark, path)
    table.replace(facts(2, MONDAY))
    table.replace(facts(3, MONDAY))
    versions = {file.parent.parent.name for file in Path(path).rglob("*.parquet")}
    assert versions == {"version=0000000001", "version=0000000003"}
    assert table.replaced_folders() == [f"version=0000000001/dates={MONDAY}"]


def test_expire_deletes_replaced_versions_immediately(spark, path, facts):
    table = open_daily_table(spark, path)
    for clicks in range(3):
        table.replace(facts(clicks, MONDAY))
    table.expire()
    assert table.replaced_folders() == []
    assert read_stored_rows(spark, path) == [(MONDAY, 2)]


def test_compaction_limits_file_count_and_preserves_rows(
    spark, path, facts, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_FOLDERS", 3)
    table = open_daily_table(spark, path)
    for clicks in range(20):
        table.append(facts(clicks // 2, MONDAY), {"load": clicks})
        table.fold()
        assert len(table.read().inputFiles()) <= 5
        assert open_daily_table(spark, path).version == table.version
    assert read_stored_rows(spark, path) == [
        (MONDAY, clicks // 2) for clicks in range(20)
    ]
    assert table.progress == {"load": 19}


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (additive_rule(["dates", "id"], keep="n > 0"), {1: 2, 2: 1}),
        (upsert_rule(["dates", "id"]), {0: -1, 1: -4, 2: 1}),
    ],
)
def test_compaction_preserves_merge_results(spark, path, monkeypatch, rule, expected):
    def make_changes(start: int, end: int, n: int):
        day = lit(MONDAY).cast("date")
        return spark.range(start, end).withColumns(
            {"dates": day, "n": lit(n).cast("long")}
        )

    monkeypatch.setattr(versioned, "FOLD_FOLDERS", 3)
    table = MergedTable(spark, path, rule)
    for changes_df in (
        make_changes(0, 20_000, 1),
        make_changes(0, 1, -1),
        make_changes(1, 2, 5),
        make_changes(1, 2, -4),
    ):
        table.merge(changes_df)
    assert table.read_since(1).count() == 2
    current_df = MergedTable(spark, path).read().filter("id < 3")
    assert {row.id: row.n for row in current_df.collect()} == expected


def test_stream_fails_when_source_table_is_rewritten(spark, path, facts, tmp_path):
    table = open_daily_table(spark, path)
    table.append(facts(1, MONDAY))
    stream_df = locations.read_stream(spark, path, FACTS_SCHEMA)
    table.replace(facts(1, MONDAY))
    with pytest.raises(PySparkException, match="has been rewritten"):
        run_stream(
            stream_df,
            lambda batch: batch.rows.count(),
            str(tmp_path / "state"),
            AVAILABLE_NOW,
        )
    with pytest.raises(ValueError, match="has been rewritten"):
        locations.read_stream(spark, path, FACTS_SCHEMA)


def test_creating_table_over_plain_parquet_fails(spark, tmp_path, facts):
    location = add_file(tmp_path, "fact_history", [make_fact(MONDAY)])
    with pytest.raises(FileExistsError):
        open_daily_table(spark, location).append(facts(1, TUESDAY))
    assert read_stored_rows(spark, location) == [(MONDAY, 2)]


def test_schema_error_lists_all_mismatches(spark, path):
    spark.sql("SELECT 'x' AS id, 1L AS company_id, 1L AS group_id").write.parquet(path)
    with pytest.raises(
        SchemaError, match="id should be bigint but is string.*campaign.*missing"
    ):
        locations.read_table(spark, path, JOBS_SCHEMA)
    with pytest.raises(SchemaError, match="create_time"):
        locations.read_stream(spark, path, EVENTS_SCHEMA)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "work")
    second = scratch_folder(spark, "work")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.startswith(checkpoint_dir)
