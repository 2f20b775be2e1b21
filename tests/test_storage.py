from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from queuecast.session import settings
from queuecast.storage import folders
from queuecast.storage.tables import CommitTable, KeyedTable
from tests.support import collect_row_counts


def test_staging_uses_shared_folder_from_session_config(spark, tmp_path):
    shared_dir = tmp_path / "shared folder"
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {folders.SHARED_FOLDER_SETTING: str(shared_dir)}):
            staged_df, odd_count = folders.stage_measuring(
                spark.range(5), F.count_if(F.col("id") % 2 == 1)
            )
    assert (staged_df.count(), odd_count) == (5, 2)
    assert list(shared_dir.rglob("*.parquet"))


def test_cleanup_removes_only_data_staged_inside_context(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_df = folders.stage(spark.range(3))
    with pytest.raises(KeyError), folders.passing_stages():
        table_dir = Path(urlparse(folders.create_temp_folder(spark, "table")).path)
        temp_paths = get_input_paths(folders.stage(retained_df))
        raise KeyError
    assert temp_paths and not any(path.exists() for path in temp_paths)
    assert (
        table_dir.is_dir()
        and retained_df.count() == folders.stage(retained_df).count() == 3
    )


def test_delete_staged_ignores_source_and_derived_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    source_df = spark.read.parquet(str(tmp_path / "mine"))
    staged_df = folders.stage(source_df)
    folders.delete_staged(source_df, staged_df.where("id > 0"))
    assert source_df.count() == staged_df.count() == 3
    folders.delete_staged(staged_df)
    assert not any(Path(urlparse(uri).path).exists() for uri in staged_df.inputFiles())


def test_create_temp_folder_raises_on_cluster_without_shared_folder():
    context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_temp_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id long")
    assert table.read().count() == 0
    assert table.commit(spark.range(2)) == 0
    with pytest.raises(Exception, match="midway"):
        table.commit(
            spark.range(8, numPartitions=4).where(
                "id < 7 OR raise_error('midway') IS NULL"
            )
        )
    assert table.last_commit() == 0
    with pytest.raises(KeyError, match="no commit 1"):
        table.read([0, 1])
    assert table.commit(spark.range(5, 6)) == 1
    assert table.commit(spark.range(100), number=1) == 1
    assert collect_row_counts(table.read()) == {(0, 0): 1, (1, 0): 1, (5, 1): 1}


def test_keyed_table_applies_upserts_across_snapshots(spark, tmp_path):
    upserts = [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {},
        {2: "again", 1: None},
        {3: "d", 9: None},
    ]
    expected_states = [{}]
    for changes in upserts:
        table = KeyedTable(
            spark, str(tmp_path), "id int, text string", ["id"], snapshot_every=2
        )
        changes_df = spark.createDataFrame(list(changes.items()), "id int, text string")
        table.upsert(changes_df.withColumn("deleted", F.isnull("text")))
        expected_states.append(
            {key: text for key, text in (expected_states[-1] | changes).items() if text}
        )
    assert dict(table.read().collect()) == expected_states[-1]
    assert [
        dict(table.read(before=commit_no).collect()) for commit_no in range(5)
    ] == expected_states[:-1]
    assert dict(table.read(matching=spark.sql("SELECT 3 AS id")).collect()) == {3: "d"}
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "commit_no=1",
        "commit_no=3",
    ]


def test_keyed_table_prunes_buckets_on_lookup_and_deletes_superseded_files(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id long, version int",
        ["id"],
        snapshot_every=2,
        buckets=8,
    )
    for version in range(6):
        table.upsert(
            spark.range(version, 100).selectExpr("id", f"{version} AS version"), version
        )
    matched_df = table.read(matching=spark.range(3, 4))
    assert matched_df.collect() == [(3, 3)]
    physical_plan = matched_df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in physical_plan
    assert sorted(
        path.parent.parent.name for path in tmp_path.glob("snapshots/*/*/_COMMITTED")
    ) == ["commit_no=3", "commit_no=5"]
    assert sorted(table.changes.commits()) == [4, 5]
    assert table.read(before=5).where("id = 50").collect() == [(50, 4)]


def test_listing_calls_per_batch_do_not_grow_with_commit_history(spark, tmp_path):
    def count_listing_calls(num_commits):
        table_dir = tmp_path / str(num_commits)
        for subdir in ("changes", "snapshots"):
            for commit_no in range(num_commits):
                commit_dir = (
                    table_dir / subdir / f"commit_no={commit_no}" / "write_id=0"
                )
                commit_dir.mkdir(parents=True)
                (commit_dir / "_COMMITTED").touch()
        table = KeyedTable(spark, str(table_dir), "id long", ["id"])
        with mock.patch(
            "queuecast.storage.tables.matching_paths", wraps=folders.matching_paths
        ) as listing_spy:
            assert table.upsert(spark.range(3)) == num_commits
            assert table.read().count() == 3
        assert not any(
            "*/write_id" in call.args[1] for call in listing_spy.call_args_list
        )
        return listing_spy.call_count

    assert count_listing_calls(300) == count_listing_calls(2)
