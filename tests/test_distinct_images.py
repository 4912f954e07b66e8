"""Test image deduplication: edge cases, skewed specimen keys and shuffle counts. All test data is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.tables import images, create_df
from tilewright.operators.groups import repartition_and_aggregate
from tilewright.plans.snapshots import deduplicate_images


def test_deduplication_distinguishes_nulls_empty_strings_and_duplicates(spark):
    null_ids = {"slide_code": None, "sample_id": None}
    catalogue_df = images(
        spark,
        {"doi": None},
        {"doi": "d.2"},
        {},
        {"seq": 20},
        {"tile": None},
        {"tile": ""},
        {"tile": "null"},
        null_ids,
        {**null_ids, "doi": None, "seq": None},
        {**null_ids, "age": None, "doi": None},
    )
    assert rows(
        deduplicate_images(catalogue_df),
        "first_seq",
        "place",
        "doi",
        "tile",
        "n_rows",
        "n_dois",
    ) == Counter(
        [
            (0, 0, None, "whole", 4, 2),
            (40, 1, "d.1", None, 1, 1),
            (50, 2, "d.1", "", 1, 1),
            (60, 3, "d.1", "null", 1, 1),
            (70, 4, "d.1", "whole", 2, 1),
            (90, 5, None, "whole", 1, 0),
        ]
    )
    assert deduplicate_images(images(spark)).isEmpty()


def test_deduplication_shuffles_once_for_grouping_and_once_for_numbering(
    spark, monkeypatch, capsys
):
    catalogue_df = images(spark, {}, {"doi": "d.2"}, {"tile": None})
    original_checkpoint = type(catalogue_df).checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(type(catalogue_df), "checkpoint", explain_and_checkpoint)
    deduplicate_images(catalogue_df).explain()
    assert re.findall(r"\bExchange (\w+)", capsys.readouterr().out) == [
        "hashpartitioning",
        "rangepartitioning",
    ]


@pytest.mark.parametrize("max_gathered_rows", [0, 3, 100])
def test_aggregation_result_is_independent_of_skew_threshold(spark, max_gathered_rows):
    data = [
        *[(None, "a")] * 4,
        (None, None),
        ("", "a"),
        ("s", "a"),
        ("s", "a"),
        *(("t", part) for part in "abcda"),
    ]
    counts_df = repartition_and_aggregate(
        create_df(spark, "key string, part string", data),
        ["key", "part"],
        F.count("*"),
        shuffle_by=["key"],
        max_gathered_rows=max_gathered_rows,
    )
    assert rows(counts_df) == Counter((*group, n) for group, n in Counter(data).items())


def test_skewed_key_is_spread_across_partitions(spark, as_at_scale):
    skewed_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "id AS part"
    )
    counts_df = repartition_and_aggregate(
        skewed_df,
        ["key", "part"],
        F.count("*"),
        shuffle_by=["key"],
        max_gathered_rows=100,
    )
    rows_per_partition = rows(counts_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) < 1000
