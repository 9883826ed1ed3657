import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdfast.sources import files, keys, table
from holdfast.sources.local import create_local_df
from holdfast.sources.table import Table
from tests.support import SimulatedJobKill, inject_failure_before_commit

SCHEMA = "key string, value int"


@pytest.fixture
def things(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/things")


def collect_sorted_rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_keeps_earlier_versions_readable(spark, things):
    assert not things.exists()
    with pytest.raises(FileNotFoundError):
        things.read()
    for value in range(1, 6):
        things.replace(
            create_local_df(spark, [("a", value)], SCHEMA), label=f"run {value}"
        )
    assert collect_sorted_rows(things.read()) == [("a", 5)] and collect_sorted_rows(
        things.read(version=2)
    ) == [("a", 2)]
    assert things.has_label("run 5") and not things.has_label("run 4")
    assert collect_sorted_rows(spark.read.parquet(*things.folders())) == [("a", 5)]
    assert collect_sorted_rows(spark.read.parquet(*things.unused_folders())) == [
        ("a", value) for value in range(1, 5)
    ]


def test_failed_write_leaves_table_unchanged(spark, things, monkeypatch):
    things.replace(create_local_df(spark, [("a", 1)], SCHEMA), ["key"])
    inject_failure_before_commit(monkeypatch, "things")
    with pytest.raises(SimulatedJobKill):
        things.merge(create_local_df(spark, [("a", 2)], SCHEMA))
    with pytest.raises(Exception, match="broken row"):
        things.replace(
            spark.range(4).select(
                F.when(F.col("id") == 3, F.raise_error("broken row")).otherwise(0)
            )
        )
    assert collect_sorted_rows(things.read()) == [("a", 1)]
    things.merge(create_local_df(spark, [("b", 3)], SCHEMA))
    assert collect_sorted_rows(things.read()) == [("a", 1), ("b", 3)]


def test_append_with_same_label_is_idempotent(spark, things):
    things.create(SCHEMA)
    assert things.read().count() == 0
    for label in ("0", "0", "1"):
        things.append(create_local_df(spark, [("a", int(label))], SCHEMA), label)
    assert collect_sorted_rows(things.read()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize(
    "rewrite_share", [0, 1_000], ids=["rewriting the table", "folding the changes"]
)
def test_merge_upserts_and_deletes_by_key_across_compactions(
    spark, things, monkeypatch, rewrite_share
):
    monkeypatch.setattr(table, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(table, "REWRITE_SHARE", rewrite_share)
    rng = random.Random(1)
    all_keys = [None, "", *"abcdef"]
    expected = {key: [0] for key in all_keys[:5]}
    things.replace(
        create_local_df(spark, [(key, 0) for key in expected], SCHEMA), ["key"]
    )
    for step in range(1, 8):
        # A key may have multiple rows, and a null value marks a delete.
        changes = {
            key: rng.choice([[step], [step, -step], [None]])
            for key in rng.sample(all_keys, 3)
        }
        rows = [(key, value) for key, values in changes.items() for value in values]
        things.merge(create_local_df(spark, rows, SCHEMA), F.col("value").isNull())
        expected |= changes
        expected_rows = sorted(
            (
                (key, value)
                for key, values in expected.items()
                for value in values
                if value is not None
            ),
            key=str,
        )
        assert collect_sorted_rows(things.read()) == expected_rows
    keys_df = create_local_df(spark, [(None,), ("a",), ("a",), ("z",)], "key string")
    assert collect_sorted_rows(things.read(keys=keys_df)) == [
        row for row in expected_rows if row[0] in (None, "a")
    ]


def test_repeated_appends_keep_folder_count_bounded(spark, things):
    things.create(SCHEMA)
    for value in range(40):
        things.append(create_local_df(spark, [("a", value)], SCHEMA), str(value))
    assert len(things.folders()) <= table.MAX_PARTITION_FOLDERS
    assert sorted(value for _, value in things.read().collect()) == list(range(40))


def test_key_lookup_prunes_buckets_and_merge_does_not_shuffle_base(
    spark, things, capsys
):
    things.replace(
        create_local_df(spark, [(str(n), n) for n in range(200)], SCHEMA), ["key"]
    )
    things.merge(create_local_df(spark, [("7", -7), ("8", -8), ("9", -9)], SCHEMA))
    matched_df = things.read(keys=create_local_df(spark, [("7",)], "key string"))
    assert collect_sorted_rows(matched_df) == [("7", -7)]
    matched_df.explain()
    assert set(re.findall(r"SelectedBucketsCount: (\d+)", capsys.readouterr().out)) == {
        "1"
    }
    things.read().explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_changes_and_lookups_over_broadcast_limit_shuffle_only_keys(
    spark, things, monkeypatch, capsys
):
    monkeypatch.setattr(table, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 1)
    things.replace(
        create_local_df(spark, [(None, 0), *((str(n), n) for n in range(200))], SCHEMA),
        ["key"],
    )
    things.merge(create_local_df(spark, [(None, -1), ("7", -7)], SCHEMA))
    matched_df = things.read(
        keys=create_local_df(spark, [(None,), ("7",), ("8",)], "key string")
    )
    for df in (things.read(), matched_df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
        assert shuffle_inputs and not any(
            "value" in columns for columns in shuffle_inputs
        )
        assert not re.search("Broadcast|Sort", plan)
    assert (
        collect_sorted_rows(matched_df) == [("7", -7), ("8", 8), (None, -1)]
        and things.read().count() == 201
    )


def test_merge_handles_key_hash_collisions(spark, things):
    # Nulls do not affect the hash, so these two keys collide.
    schema = "a string, b string, value int"
    things.replace(
        create_local_df(spark, [("x", None, 1), (None, "x", 2)], schema), ["a", "b"]
    )
    things.merge(create_local_df(spark, [("x", None, 3)], schema))
    assert collect_sorted_rows(things.read()) == [("x", None, 3), (None, "x", 2)]


def test_partitioned_folder_is_unused_once_no_table_references_it(spark, tmp_path):
    df = create_local_df(spark, [("left", 1), ("right", 2)], SCHEMA)
    left, right = (Table(spark, f"{tmp_path}/{name}") for name in ("left", "right"))
    first_dir, second_dir = (
        table.write_partitioned(df, "key", str(tmp_path)) for _ in range(2)
    )
    for target, partition_dir in (
        (left, f"{first_dir}/key=left"),
        (right, f"{first_dir}/key=right"),
        (left, f"{second_dir}/key=left"),
    ):
        target.adopt(partition_dir, df.select("value").schema)
    assert left.unused_folders() == []
    right.adopt(f"{second_dir}/key=right", df.select("value").schema)
    assert left.unused_folders() == right.unused_folders() == [first_dir]


def test_partitioned_write_publishes_multiple_tables(spark, tmp_path):
    df = create_local_df(
        spark, [("left", "a", None), ("right", None, 1)], f"side string, {SCHEMA}"
    )
    output_dir = table.write_partitioned(df, "side", str(tmp_path))
    tables = []
    for name, column in {"left": "key", "right": "value", "none": "key"}.items():
        tables.append(Table(spark, f"{tmp_path}/{name}"))
        tables[-1].adopt(f"{output_dir}/side={name}", df.select(column).schema, "run")
    assert [collect_sorted_rows(target.read()) for target in tables] == [
        [("a",)],
        [(1,)],
        [],
    ] and tables[2].has_label("run")


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/version", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/version", "second")
    assert files.read_text(spark, f"{tmp_path}/version") == "first"


def test_temporary_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with files.temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not files.exists(spark, folder)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(fake_spark)
