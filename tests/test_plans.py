"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.sessions import settings
from tests.tables import images, make_lookups
from tilewright.operators.joins import join_on
from tilewright.plans.constructs import suggest_symbols
from tilewright.plans.curation import select_publications
from tilewright.queries import constructs, curation, summaries
from tilewright.sources.tables import read_table


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_selection_uses_single_scan_without_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(curation.select_eligible_images(spark, small_dir), capsys)
    assert "StringContains(published_externally,1)" in plan
    assert "captured_at" not in plan
    assert not re.search(r"\bExchange\b", plan)


def test_exact_doi_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    selected_df = select_publications(
        read_table(spark, small_dir, "images"), ("a", "b")
    )
    assert "In(doi, [a,b])" in get_query_plan(selected_df, capsys)


@pytest.mark.parametrize(
    "query",
    [summaries.top_lines_per_publication, summaries.review_sample],
    ids=lambda q: q.__name__,
)
def test_top_rows_are_limited_before_shuffle(spark, small_dir, capsys, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, small_dir), capsys)
    )


def test_suggest_symbols_avoids_broadcast_even_for_small_inputs(spark, capsys):
    suggestions_df = suggest_symbols(
        images(spark, {"publishing_name": "a-2"}), make_lookups(spark).constructs
    )
    assert suggestions_df.collect() == [("a-2", "A1", 1, 1)]
    assert "Broadcast" not in get_query_plan(suggestions_df, capsys)


def test_skew_join_splits_hot_key_even_when_joined_to_aggregate(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, NULL, id) AS key"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_on(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df, capsys)
