"""Test source mixing against a water-filling reference, and its splitting tree against the hypergeometric distribution."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.tables import read_table_rows, create_df
from tilewright.llm import mixing, queries
from tilewright.llm.mixing import (
    assign_draws_to_shards,
    sample_hypergeometric,
    plan_mix,
)


def compute_reference_targets(sizes: Counter, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining, uncapped_weights = sizes.total() - sum(capped.values()), {
            s: w for s, w in weights.items() if s not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_usage_matches_targets(usage: list, records: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (r[0], len(words_of(r[1]))) for r in records
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for row in usage:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )


def generate_skewed_sources() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["hot"] * 300
        + ["B"] * 80
        + ["é"] * 3
        + ["😀"] * 40
        + ["￮"] * 30
        + [None] * 60
        + [""] * 2
    )
    records = [
        (i, generate_text(rng, rng.randint(1, 60)), None, source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [(None, text, None, "B") for text in EDGE_CASE_TEXTS]
    edge_cases += [
        (7, None, None, "blank"),
        (8, generate_text(rng, 30_000), None, "hot"),
    ]
    return records + edge_cases + [records[0]] * 100


def test_draws_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).select(
        sample_hypergeometric(F.lit(30), F.lit(12), F.lit(22), F.col("id")).alias("k")
    )
    observed = values(samples_df, "k")
    assert set(observed) <= set(range(4, 13))
    for k in range(4, 13):
        expected = 20_000 * math.comb(12, k) * math.comb(18, 22 - k) / math.comb(30, 22)
        assert abs(observed[k] - expected) <= 4 * math.sqrt(expected) + 1


def test_assigns_each_draw_once_to_balanced_and_shuffled_shards(spark):
    quotas = {0: 7000, 1: 1, 2: 2500, 5: 499}
    assignments = assign_draws_to_shards(
        create_df(spark, "source_no int, quota bigint", quotas.items()), 70
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, draw) for source, n in quotas.items() for draw in range(n)
    ]
    assert Counter(Counter(row.shard for row in assignments).values()) == {
        143: 60,
        142: 10,
    }
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_no == 0
    )
    # A global shuffle would give a mean of 100 and a variance of about 30.
    assert (
        15
        < sum((first_source_counts[shard] - 100) ** 2 for shard in range(70)) / 70
        < 50
    )


def test_targets_are_met_regardless_of_row_order(spark, as_at_scale):
    records = generate_skewed_sources()
    usage, reordered_usage = (
        plan_mix(docs, (1, 2, 3), block_docs=4, shard_words=9000).usage().collect()
        for docs in (
            create_documents_df(spark, records),
            create_documents_df(spark, records[::-1], 5),
        )
    )
    assert_usage_matches_targets(usage, records)
    assert sorted(map(repr, usage)) == sorted(map(repr, reordered_usage))
    positions = sorted(tuple(position) for row in usage for position in row.places)
    assert positions == [
        (shard, i)
        for shard, n in sorted(Counter(s for s, _ in positions).items())
        for i in range(n)
    ]


def test_mix_preserves_schema_and_shuffles_rows(spark):
    docs = create_documents_df(
        spark,
        [
            (i, "two words", None, source)
            for i, source in enumerate("a" * 10 + "b" * 60 + "c" * 10)
        ],
    )
    mixed_df = plan_mix(docs, {"a": 1, "b": 1}, share=0.5).rows()
    assert mixed_df.dtypes == docs.dtypes
    actual = mixed_df.collect()
    assert Counter(Counter((row.source, row.doc_id) for row in actual).values()) == {
        2: 10,
        1: 20,
    }
    assert {row.source for row in actual[:20]} == {"a", "b"} and {
        row.shard for row in actual
    } == {"shard"}


def test_heavily_duplicated_row_is_spread_across_partitions_without_changing_mix(
    spark, as_at_scale
):
    docs = create_documents_df(
        spark,
        [(i, "two words", None, "ab"[i % 2]) for i in [*range(1, 401), *[0] * 403]],
    )
    baseline_mix, skew_aware_mix = (
        plan_mix(docs, (1, 2), task_copies=n) for n in (403, 10)
    )
    assert skew_aware_mix.has_crowd and not baseline_mix.has_crowd
    assert sorted(map(repr, skew_aware_mix.placed_rows().collect())) == sorted(
        map(repr, baseline_mix.placed_rows().collect())
    )
    copies_per_partition = rows(
        skew_aware_mix.members.selectExpr("key.doc_id", "spark_partition_id()")
    )
    assert (
        copies_per_partition.total() == 803 and max(copies_per_partition.values()) < 150
    )


def test_rows_with_same_string_representation_stay_distinct(spark):
    schema = "doc_id bigint, text string, source string, `a.b` array<string>, notes map<string, string>"
    records = [
        (1, "a", None, [], {}),
        (1, "a", "null", [], {}),
        (2, "a, b", "c", [], {}),
        (2, "a", "b, c", [], {}),
        (3, "a", "d", [None, "x"], {}),
        (3, "a", "d", ["x", None], {}),
        (3, "a", "d", [], {"k": None}),
        (3, "a", "d", [], {"k": "null"}),
    ]
    source_sizes = {None: 1, "null": 1, "c": 2, "b, c": 1, "d": 4}
    actual = (
        plan_mix(spark.createDataFrame(records, schema), source_sizes).rows().collect()
    )
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, records))


def test_rejects_too_many_sources_before_computing_targets_in_single_task(
    spark, monkeypatch
):
    monkeypatch.setattr(
        mixing, "_with_targets", lambda *_: pytest.fail("the targets were set")
    )
    docs = spark.range(mixing.MAX_SOURCES + 1).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id) AS source"
    )
    with pytest.raises(ValueError, match="at most"):
        plan_mix(docs, (1, 2, 3))


@pytest.mark.parametrize("records", [[], [(1, None, None, None), (2, " ", None, "a")]])
def test_mix_is_empty_when_input_has_no_words(spark, records):
    mix = plan_mix(create_documents_df(spark, records), (1, 2, 3))
    assert rows(mix.usage(), "doc_id", "target", "taken") == Counter(
        (record[0], 0.0, 0) for record in records
    )


def test_stored_document_mix_matches_targets(spark, small_dir):
    records = [tuple(row.values()) for row in read_table_rows(small_dir, "documents")]
    assert_usage_matches_targets(
        queries.source_mix(spark, small_dir).collect(), records
    )
