"""Test that incremental tables neither lose nor duplicate rows when a job fails or reruns."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbside.operators import versions
from kerbside.operators.cleaning import clean
from kerbside.operators.counts import union_all
from kerbside.plans import day_table, incremental
from kerbside.plans.upsert import ViolationStore
from kerbside.sources import workspace
from kerbside.sources.batch_table import BatchTable
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import timestamp_at, delivery, make_violation


def with_failing_column(df, column):
    """Replace the column with an expression that fails any task that evaluates it."""
    return df.withColumn(
        column, F.when(F.isnull(F.raise_error("stopped")), F.col(column))
    )


def get_data_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def test_batches_are_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", union_all, fan_in=2)
    assert table.read().collect() == []
    for batch_id in range(7):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert_same_rows(table.read(), [(row_id,) for row_id in range(batch_id + 1)])
        assert len(table.live_paths()) == (batch_id + 1).bit_count()


def test_replay_preserves_rows_after_superseded_files_are_deleted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", union_all, fan_in=2)
    table.add(0, spark.range(0, 1))
    superseded_files = get_data_file_mtimes(tmp_path)
    table.add(1, spark.range(1, 2))
    for file in superseded_files:
        file.unlink()
    table.add(1, spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_uncommitted_batch_is_not_visible_and_cannot_be_skipped(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", union_all)
    table.add(0, spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.add(1, with_failing_column(spark.range(5), "id"))
    assert_same_rows(table.read(), [(0,)])
    with pytest.raises(ValueError, match="cannot take batch 2"):
        table.add(2, spark.range(1))


def test_upserts_are_atomic_and_safe_to_retry(spark, frame, tmp_path):
    def make_updates(**severities):
        rows = [
            delivery(violation_id=key, severity=severity)
            for key, severity in severities.items()
        ]
        return clean(frame(rows, "raw_violations"))

    store = ViolationStore(spark, f"{tmp_path}/store")
    history_df = frame([make_violation(violation_id=key) for key in "aabb"])
    store.initialise(history_df)
    with pytest.raises(Exception, match="stopped"):
        store.merge(with_failing_column(make_updates(b="1", c="1"), "severity"))
    assert_same_rows(store.read().drop("merge_action"), history_df)

    store.merge(make_updates(b="1", c="1"))
    store.initialise(history_df)
    store.merge(make_updates(b="1", c="1"))
    store.merge(make_updates(c=None, d="2"))
    assert_same_rows(
        store.read().select("violation_id", "severity", "merge_action"),
        [
            ("a", 3, "kept"),
            ("a", 3, "kept"),
            ("b", 1, "updated"),
            ("c", None, "updated"),
            ("d", 2, "inserted"),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_upsert_handles_null_blank_and_skewed_ids(
    request, spark, frame, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
    unchanged_ids = [None, None, "", " a", *["idle"] * 40]
    rows = [delivery(n, violation_id="hot", severity=str(n)) for n in range(40)]
    rows += [
        delivery(40 + n, violation_id=key) for n, key in enumerate([None, " ", " a"])
    ] * 2
    store = ViolationStore(spark, f"{tmp_path}/store")
    store.initialise(
        frame(
            [make_violation(violation_id=key) for key in unchanged_ids + ["hot"] * 40]
        )
    )
    for batch in (rows, []):
        store.merge(clean(frame(batch, "raw_violations")))
        assert_same_rows(
            store.read().select("violation_id", "severity", "merge_action"),
            [
                ("hot", 39, "updated"),
                ("a", 3, "inserted"),
                *((k, 3, "kept") for k in unchanged_ids),
            ],
        )


def test_large_merge_scans_stored_ids_once(frame, metered, as_if_large):
    stored_df, rows_read = metered(
        frame([make_violation(violation_id=key) for key in "a" * 40 + "b"])
    )
    changes_df = versions.with_merge_action(
        frame([make_violation(violation_id=k) for k in "ac"]), stored_df
    )
    assert_same_rows(
        changes_df.select("violation_id", "merge_action"),
        [("a", "updated"), ("c", "inserted")],
    )
    assert rows_read.value == 41


@pytest.mark.parametrize("large", [False, True])
def test_merge_shuffles_each_side_once(
    request, spark, frame, tmp_path, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
    store = ViolationStore(spark, f"{tmp_path}/store")
    plans = []
    store.initialise(frame([make_violation()]))
    monkeypatch.setattr(
        BatchTable,
        "add",
        lambda self, batch_id, df: plans.append(get_physical_plan(df)),
    )
    store.merge(clean(frame([delivery()], "raw_violations")))
    assert len(re.findall(r"^\(\d+\) Exchange", plans[0], re.MULTILINE)) == 2
    assert ("BroadcastHashJoin LeftSemi" in plans[0]) != large


def test_overlay_scans_changes_once_for_updated_ids_and_once_for_rows(frame, metered):
    def make_merge_actions(keys, action):
        df = frame([make_violation(violation_id=key) for key in keys])
        return df.select("violation_id", F.lit(action).alias("merge_action"))

    changes_df, rows_read = metered(
        make_merge_actions("b", "updated").union(make_merge_actions("cd", "inserted"))
    )
    assert_same_rows(
        versions.overlay([make_merge_actions([None, *"abb"], "kept"), changes_df]),
        [
            (None, "kept"),
            ("a", "kept"),
            ("b", "updated"),
            ("c", "inserted"),
            ("d", "inserted"),
        ],
    )
    assert rows_read.value == 2 * 3


def test_late_records_load_idempotently_without_rewriting_files(spark, frame, tmp_path):
    def make_violations_on_days(*days):
        return frame([make_violation(timestamp=timestamp_at(days=day)) for day in days])

    path = f"{tmp_path}/days"
    day_table.load_delivery(make_violations_on_days(0, 1), path, "first")
    original_mtimes = get_data_file_mtimes(path)
    with pytest.raises(Exception, match="stopped"):
        day_table.load_delivery(
            with_failing_column(make_violations_on_days(1, 2), "severity"),
            path,
            "second",
        )
    for _ in range(2):
        day_table.load_delivery(make_violations_on_days(1, 2), path, "second")

    assert original_mtimes.items() <= get_data_file_mtimes(path).items()
    assert_same_rows(
        day_table.read_day_table(spark, path).groupBy("violation_date").count(),
        [
            (timestamp_at(days=day).date(), row_count)
            for day, row_count in enumerate([1, 2, 1])
        ],
    )


def test_incremental_counts_resume_from_first_uncommitted_batch(spark, frame, tmp_path):
    batches = [
        frame([make_violation(location=name) for name in names])
        for names in ("aab", "ccb", "b")
    ]
    failing_batches = [with_failing_column(batch, "location") for batch in batches]
    folder = f"{tmp_path}/results"
    with pytest.raises(Exception, match="stopped"):
        incremental.IncrementalResults(spark, folder).catch_up(
            [batches[0], *failing_batches[1:]]
        )

    results = incremental.IncrementalResults(spark, folder)
    assert results.catch_up([failing_batches[0], *batches[1:]]) == [1, 2]
    assert results.catch_up(failing_batches) == []
    assert_same_rows(results.publish(top_n=1)["top_1_locations"], [("b", 3)])


@pytest.mark.parametrize(
    ("minutes", "sizes"), [(range(7), [2, 2, 3]), ([5, 5], [0, 0, 2])]
)
def test_each_delivery_is_assigned_to_exactly_one_batch(frame, minutes, sizes):
    raw_df = frame(
        [delivery(received_at=timestamp_at(minutes=m)) for m in minutes],
        "raw_violations",
    )
    batches = incremental.split_by_arrival(
        raw_df, incremental.compute_batch_boundaries(raw_df, 3)
    )
    assert [batch.count() for batch in batches] == sizes


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    workspace.checkpoint(spark.range(1))
    assert set(Path(shared_folder).glob("*/rdd-*")) > existing_checkpoints
    assert workspace.new_workspace_path(spark, "job").startswith(
        f"{shared_folder}/job-"
    )


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
