"""Tests that sketches and sampling stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.comparison import rows
from tests.tables import read_table_rows
from tilewright.jobs.snapshots import SpecimenSummaries
from tilewright.plans.summaries import sample_slides
from tilewright.queries import summaries
from tilewright.sources.tables import read_table


def test_approx_distinct_specimens_is_accurate_for_small_publications(spark, odd_dir):
    current, previous = (
        [
            (row["doi"], row["sample_id"])
            for row in read_table_rows(odd_dir, name)
            if None not in (row["doi"], row["sample_id"])
        ]
        for name in ("images", "images_prev")
    )
    estimates = summaries.approx_distinct_specimens(spark, odd_dir).collect()
    assert Counter(row.doi for row in estimates) == Counter(
        {None, *dict(current + previous)}
    )
    for doi, n_rows, *approx_counts in estimates:
        sample_lists = [
            [sample for row_doi, sample in pairs if doi in (row_doi, None)]
            for pairs in (current, previous, current + previous)
        ]
        assert n_rows == len(sample_lists[2])
        assert approx_counts == pytest.approx(
            [len(set(samples)) for samples in sample_lists], rel=0.03
        )


def test_merges_stored_sketches_of_large_snapshots(spark, tmp_path):
    store = SpecimenSummaries(spark, str(tmp_path))
    for name, start_id in (("2024/01", 0), ("2025/01", 100_000)):
        store.store_sketches(
            name,
            spark.range(start_id, start_id + 150_000).selectExpr(
                "'d' AS doi", "string(id) AS sample_id"
            ),
        )
    for row in store.estimate("2025/01", "2024/01").collect():
        assert row[1:] == pytest.approx((300_000, 150_000, 150_000, 250_000), rel=0.03)
    with pytest.raises(LookupError, match="2023/01"):
        store.estimate("2025/01", "2023/01")


def test_span_quantiles_are_observed_values_within_rank_error(spark, odd_dir):
    capture_times = defaultdict(lambda: defaultdict(list))
    for row in read_table_rows(odd_dir, "images"):
        if None not in (row["doi"], row["slide_code"], row["captured_at"]):
            capture_times[row["doi"]][row["slide_code"]].append(row["captured_at"])
    result = summaries.approx_imaging_spans(spark, odd_dir).collect()
    assert sorted(row.doi for row in result) == sorted(capture_times)
    for doi, n_slides, max_span, *quantiles in result:
        spans = [
            (max(times) - min(times)) // timedelta(seconds=1)
            for times in capture_times[doi].values()
        ]
        assert (n_slides, max_span) == (len(spans), max(spans))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in spans
            assert (
                sum(span <= quantile for span in spans)
                >= (probability - 0.01) * n_slides
            )
            assert (
                sum(span < quantile for span in spans)
                <= (probability + 0.01) * n_slides
            )


def test_sample_screening_has_no_false_negatives(spark, odd_dir):
    known_ids = {row["sample_id"] for row in read_table_rows(odd_dir, "images_prev")}
    counts = Counter(
        row["sample_id"]
        for row in read_table_rows(odd_dir, "images")
        if row["sample_id"] is not None
    )
    screened = summaries.screen_new_samples(spark, odd_dir).collect()
    assert sorted(row[:2] for row in screened) == sorted(counts.items())
    assert all(row.maybe_seen for row in screened if row.sample_id in known_ids)
    false_positive_flags = [
        row.maybe_seen for row in screened if row.sample_id not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_empty_snapshot_filter_matches_no_samples(
    spark, small_dir, empty_dir, tmp_path
):
    store = SpecimenSummaries(spark, str(tmp_path))
    store.store_filter("empty", read_table(spark, empty_dir, "images"))
    screened_df = store.screen(read_table(spark, small_dir, "images"), "empty")
    assert {row.maybe_seen for row in screened_df.collect()} == {False}


def test_review_sample_is_uniform_and_ignores_row_order_and_duplicates(
    spark, medium_dir
):
    slides_by_doi = defaultdict(set)
    for row in read_table_rows(medium_dir, "images"):
        if None not in (row["doi"], row["slide_code"]) and "1" in (
            row["published_externally"] or ""
        ):
            slides_by_doi[row["doi"]].add(row["slide_code"])
    sampled = rows(summaries.review_sample(spark, medium_dir))
    assert Counter((doi, rank, n) for doi, rank, _, n in sampled.elements()) == Counter(
        (doi, i + 1, len(codes))
        for doi, codes in slides_by_doi.items()
        for i in range(min(20, len(codes)))
    )
    assert len({(doi, slide) for doi, _, slide, _ in sampled}) == len(sampled)
    in_first_half = [
        sorted(slides_by_doi[doi]).index(slide) < n / 2
        for doi, _, slide, n in sampled
        if n > 40
    ]
    assert 0.4 < sum(in_first_half) / len(in_first_half) < 0.6
    images_df = read_table(spark, medium_dir, "images")
    assert (
        rows(
            sample_slides(
                images_df.union(images_df.filter("area = 'VNC'")).repartition(5)
            )
        )
        == sampled
    )
