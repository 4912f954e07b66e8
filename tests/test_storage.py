"""Tests for the TSV dialect, table stores and shared scratch folder."""

from collections import Counter
from itertools import product
from types import SimpleNamespace

import pytest

from tests.comparison import rows
from tests.tables import read_output, create_df
from tilewright.functions.text import format_tsv_line
from tilewright.sources.scratch import new_scratch_path, get_shared_folder
from tilewright.sources.stores import (
    BatchStore,
    UpsertTable,
    WriteLog,
    build_range_filter,
)
from tilewright.sources.tsv import read_tsv, write_tsv


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = sorted(
        {
            "".join(chars)
            for chars in product(
                ["", "a", " ", "\t", '"', "\r", "\n", "\\", "#", "é"], repeat=3
            )
        }
    )
    pairs = list(zip(texts, reversed(texts))) + [("", "")]
    input_df = create_df(spark, "a string, b string", pairs).coalesce(1)
    write_tsv(input_df, str(tmp_path / "out"))
    assert read_output(tmp_path / "out") == (["a", "b"], [list(pair) for pair in pairs])
    assert rows(
        read_tsv(spark, str(tmp_path / "out"), "a string, b string")
    ) == Counter(pairs)
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_bytes().decode() == "a\tb\n" + "".join(
        f"{line}\n"
        for (line,) in input_df.select(format_tsv_line(["a", "b"])).collect()
    )


def test_write_log_is_idempotent_and_ignores_uncommitted_writes(spark, tmp_path):
    log = WriteLog(spark, str(tmp_path), "n int")
    assert log.read().isEmpty()
    for number in (0, 1, 1, 2):
        log.write(create_df(spark, "n int", [(number,)]), number)
    (marker,) = tmp_path.glob("000000000002-*/_SUCCESS")
    marker.unlink()
    assert rows(log.read()) == Counter([(0,), (1,)])
    assert rows(log.read_latest(before=1)) == Counter([(0,)])
    assert log.next_number() == 2


def test_compaction_preserves_upsert_results(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    expected = {}
    for batch_id, changes in [
        (0, {"a": 9, None: 1}),
        (1, {"a": 2}),
        (1, {"a": 2}),
        (2, {None: None, "b": 3}),
        (3, {}),
    ]:
        table.upsert(create_df(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert rows(table.read()) == Counter(expected.items())
    assert len(list((tmp_path / "compacted").iterdir())) == 2


def test_read_merges_full_batch_with_key_filtered_history(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    keys_df = create_df(spark, "key string", [("a",), (None,)])
    for batch_id, changes, expected in [
        (0, {"a": 1, "b": 1, None: 1}, {"a": 1, "b": 1, None: 1}),
        (1, {"a": 2, "c": 2}, {"a": 2, "c": 2, None: 1}),
        (1, {"a": 2, "c": 2}, {"a": 2, "c": 2, None: 1}),
        (2, {}, {"a": 2, None: 1}),
    ]:
        table.upsert(create_df(spark, schema, changes.items()), batch_id)
        assert rows(
            table.read(keys_df, before=batch_id, plus_batch=batch_id)
        ) == Counter(expected.items())


def test_range_filter_scans_small_fraction_of_history(spark, tmp_path):
    store = BatchStore(
        spark, str(tmp_path), "key bigint, batch int", cluster_by="key", fan_in=3
    )
    for batch_id in [*range(9), 8, *range(9, 22)]:
        store.append(
            spark.range(20_000, numPartitions=1).selectExpr(
                "id AS key", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    range_filter = build_range_filter(
        create_df(spark, "key bigint", [(5,), (15_000,)]), "key"
    )
    result_df = store.read(before=21, select=lambda df: df.filter(range_filter))
    assert sorted(result_df.collect()) == list(product([5, 15_000], range(21)))
    assert len({path.split("/")[-2] for path in result_df.inputFiles()}) == 3
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 21 * 20_000 / 20


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "work")


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
