from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_row_counts
from tillhouse.plans.retention import purge_stale_builds
from tillhouse.scratch import (
    materialize,
    get_checkpoint_folder,
    temporary_tables,
    workspace,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.layer import JOURNAL_DIR, Layer


def ids(layer: Layer, table: str) -> list[int]:
    return sorted(row.id for row in layer.current()[table].collect())


def build(layer: Layer, **row_counts: int) -> Layer:
    with layer.rebuild() as draft:
        for table, num_rows in row_counts.items():
            draft.write(table, layer.spark.range(num_rows, numPartitions=1))
    return layer


@pytest.fixture
def location(tmp_path) -> Path:
    return tmp_path / "a folder with spaces"


@pytest.fixture
def layer(spark, location) -> Layer:
    return build(Layer(spark, str(location), "test"), first=2, second=3)


def test_rebuild_replaces_all_tables_only_on_commit(spark, layer):
    with layer.rebuild() as draft:
        draft.write("first", layer.current()["first"].selectExpr("id + 10 as id"))
        assert ids(layer, "first") == [0, 1]
    assert list(layer.current()) == ["first"]
    assert ids(layer, "first") == [10, 11]


def test_amend_preserves_other_tables(spark, layer):
    with layer.amend() as draft:
        draft.append("first", spark.range(7, 8))
    assert (ids(layer, "first"), ids(layer, "second")) == ([0, 1, 7], [0, 1, 2])


def test_failed_build_rolls_back_and_leaves_no_files(spark, layer):
    with pytest.raises(ZeroDivisionError), layer.rebuild() as draft:
        draft.write("first", spark.range(9))
        raise ZeroDivisionError
    assert ids(layer, "first") == [0, 1]
    assert layer.superseded() == []


def test_concurrent_write_conflict_rejects_later_commit(spark, layer, location):
    with pytest.raises(FileExistsError), layer.rebuild() as draft:
        draft.write("first", spark.range(9))
        build(Layer(spark, str(location), "test"), first=1)
    assert ids(layer, "first") == [0]


def test_layer_deletes_own_superseded_builds_but_only_lists_those_of_other_runs(
    spark, layer, location
):
    (earlier_build_dir,) = location.glob("test/build-*")
    later_layer = build(build(Layer(spark, str(location), "test"), first=5), first=1)
    later_layer.sweep()
    assert later_layer.superseded() == [str(earlier_build_dir)]
    assert len(list(location.glob("test/build-*"))) == 2


def test_journal_is_hidden_and_dropped_on_table_overwrite(spark, layer):
    with layer.amend() as draft:
        draft.append("first" + JOURNAL_DIR, spark.range(1))
        draft.append("first", spark.range(1))
    assert list(layer.current()) == ["first", "second"]
    assert "first" + JOURNAL_DIR in layer.current()
    with layer.amend() as draft:
        draft.write("first", spark.range(1))
    assert "first" + JOURNAL_DIR not in layer.current()


def test_layers_with_different_prefixes_can_share_location(spark, layer, location):
    prefixed_layer = build(Layer(spark, str(location), "test", prefix="eu_"), first=1)
    assert (ids(layer, "first"), ids(prefixed_layer, "first")) == ([0, 1], [0])
    assert prefixed_layer.current().locations("first")[0].endswith("/eu_first")


@pytest.mark.parametrize("prefix", ["../", "_hidden", "a b", "x;"])
def test_invalid_prefix_is_rejected(spark, location, prefix):
    with pytest.raises(ValueError):
        Layer(spark, str(location), "test", prefix)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(2), "numbers")
    assert collect_row_counts(df) == Counter([(0,), (1,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_context_managers_delete_only_their_own_intermediate_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with workspace(spark) as scratch:
        step_df = scratch.store(spark.range(2), "step")
        result_df = materialize(spark.range(2), "result")
    with temporary_tables(spark):
        (thread_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(2), "step")
        )
    assert list(map(exists_on_disk, [step_df, result_df, thread_df])) == [
        False,
        True,
        False,
    ]


def test_purge_deletes_uncommitted_build_and_keeps_referenced_files(
    spark, layer, location
):
    with Layer(spark, str(location), "test").amend() as draft:
        draft.write("first", spark.range(1))
    spark.range(9).write.parquet(f"{layer.folder.fresh('build').location}/first")
    assert purge_stale_builds(layer) == layer.superseded() == []
    assert (ids(layer, "first"), ids(layer, "second")) == ([0], [0, 1, 2])


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))
