"""Tests that evaluate the models on held-out data."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows, values
from tests.tables import (
    images,
    listing,
    read_table_rows,
    create_df,
    make_tile_overrides,
)
from tilewright.models.completion import predict_completion
from tilewright.models.effectors import score_effectors
from tilewright.models.imputation import predict_area, suggest_doi
from tilewright.models.linkage import link_unparsed_files
from tilewright.models.protocols import cluster_protocols, harmonise_spellings
from tilewright.plans.curation import get_denylist_patterns
from tilewright.queries import models
from tilewright.queries.defaults import LEARN_BEFORE
from tilewright.sources.tables import read_table

BEFORE_TRAINING_CUTOFF = LEARN_BEFORE - timedelta(microseconds=1)


def area_under_curve(labelled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


@pytest.mark.parametrize(
    ("query", "label", "is_known", "baseline_column", "least_gain"),
    [
        pytest.param(
            models.predict_missing_area,
            "area",
            lambda area: area in ("Brain", "VNC"),
            "tile",
            -0.005,
            id="area",
        ),
        pytest.param(
            models.suggest_missing_doi,
            "doi",
            lambda doi: doi is not None,
            "publishing_name",
            0.02,
            id="doi",
        ),
    ],
)
def test_imputation_accuracy_meets_single_column_baseline(
    spark, medium_dir, query, label, is_known, baseline_column, least_gain
):
    label_counts = defaultdict(Counter)
    scoring_rows = []
    for row in read_table_rows(medium_dir, "images"):
        if (
            is_known(row[label])
            and row["captured_at"] is not None
            and row["captured_at"] < LEARN_BEFORE
        ):
            label_counts[row[baseline_column]][row[label]] += 1
        else:
            scoring_rows.append(row)
    result = query(spark, medium_dir).collect()
    total_counts = sum(label_counts.values(), Counter())
    predictions = {seq: prediction for seq, prediction, _ in result}
    assert sorted(row.seq for row in result) == sorted(
        row["seq"] for row in scoring_rows
    )
    assert set(predictions.values()) <= set(total_counts)
    assert all(1 / len(total_counts) <= row.confidence <= 1 for row in result)
    held_out = [row for row in scoring_rows if is_known(row[label])]
    baseline_accuracy = mean(
        label_counts.get(row[baseline_column], total_counts).most_common(1)[0][0]
        == row[label]
        for row in held_out
    )
    assert (
        mean(predictions[row["seq"]] == row[label] for row in held_out)
        >= baseline_accuracy + least_gain
    )


def test_imputation_avoids_label_leakage_and_handles_unseen_values(spark):
    training_rows = [
        {"tile": "cord", "area": "VNC", "captured_at": BEFORE_TRAINING_CUTOFF},
        {"tile": None, "captured_at": BEFORE_TRAINING_CUTOFF},
    ]
    scoring_rows = [
        {"tile": "cord", "captured_at": LEARN_BEFORE},
        {"tile": None, "area": "VNC"},
        {"tile": "new", "area": None},
    ]
    predictions_df = predict_area(
        images(spark, *training_rows, *scoring_rows), LEARN_BEFORE
    )
    assert rows(predictions_df) == Counter(
        [(20, "VNC", 2 / 3), (30, "Brain", 2 / 3), (40, "Brain", 0.5)]
    )


def test_nothing_is_imputed_without_training_rows(spark):
    assert suggest_doi(
        images(spark, {}, {"doi": None, "captured_at": BEFORE_TRAINING_CUTOFF}),
        LEARN_BEFORE,
    ).isEmpty()


def test_completion_forecast_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    forecast = rows(models.predict_tile_set_completion(spark, medium_dir))
    labelled_scores = [
        (is_complete, probability) for _, is_complete, probability in forecast
    ]
    assert area_under_curve(labelled_scores) > 0.7
    assert mean(
        probability - is_complete for is_complete, probability in labelled_scores
    ) == pytest.approx(0, abs=0.05)
    assert rows(models.predict_tile_set_completion(spark, medium_dir)) == forecast


def test_completion_forecast_falls_back_to_base_rate(spark):
    images_df = images(
        spark,
        *make_tile_overrides("old", captured_at=BEFORE_TRAINING_CUTOFF),
        *make_tile_overrides("new", ["ventral"]),
    )
    assert rows(predict_completion(images_df, LEARN_BEFORE)) == Counter(
        [("new", False, 2 / 3)]
    )


def test_denylisted_effectors_score_high_without_label_leakage(spark, medium_dir):
    scores = models.flag_stochastic_effectors(spark, medium_dir).collect()
    effector_counts = Counter(
        row["effector"]
        for row in read_table_rows(medium_dir, "images")
        if row["effector"] is not None
    )
    assert sorted(row[:2] for row in scores) == sorted(effector_counts.items())
    assert (
        area_under_curve(
            [(row.is_listed, row.score) for row in scores if row.n_images >= 30]
        )
        > 0.8
    )

    top_unlisted = max(
        (row for row in scores if not row.is_listed), key=lambda row: row.n_images
    )
    entry_df = create_df(
        spark, "effector_pattern string", [(f"^{re.escape(top_unlisted.effector)}$",)]
    )
    extended_denylist = get_denylist_patterns(
        read_table(spark, medium_dir, "denylist").union(entry_df)
    )
    rescored_df = score_effectors(
        read_table(spark, medium_dir, "images"), extended_denylist
    ).filter(F.col("effector") == top_unlisted.effector)
    assert rows(rescored_df, "is_listed", "score") == Counter(
        [(True, top_unlisted.score)]
    )


def test_protocol_clustering_groups_spelling_variants(spark):
    oil = "Lens 63x/1.3 | Resin R2 | 3 days"
    dry = "Lens 20x | Dry seal | mature"
    variants = {
        ("Lens 63x/1.3", "Resin R2", "3 days"): (
            30,
            ("Lens 63x/1.3", "Resin R2", "3 days"),
            oil,
        ),
        ("lens 63X/1.30", "Resin R2\tcold", " 3 days"): (
            2,
            ("Lens 63x/1.3", "Resin R2", "3 days"),
            oil,
        ),
        ("Lens 63x/1.3", "Resin R2", "30 days"): (
            1,
            ("Lens 63x/1.3", "Resin R2", "30 days"),
            oil,
        ),
        ("Lens 63x/1.3", "Resin R5", "3 days"): (
            1,
            ("Lens 63x/1.3", "Resin R5", "3 days"),
            oil,
        ),
        ("Lens 20x", "Dry seal", "mature"): (
            20,
            ("Lens 20x", "Dry seal", "mature"),
            dry,
        ),
        ("Lens 20x", "Dry seal", "NA"): (2, ("Lens 20x", "Dry seal", None), dry),
        ("Lens 20x", None, ""): (1, ("Lens 20x", None, None), dry),
    }
    fields = ("objective_name", "mounting_protocol", "age")
    images_df = images(
        spark,
        *(
            dict(zip(fields, raw))
            for raw, (n, _, _) in variants.items()
            for _ in range(n)
        ),
    )
    assert rows(cluster_protocols(images_df)) == Counter(
        (*raw, n, *harmonised, protocol, {oil: 34, dry: 23}[protocol])
        for raw, (n, harmonised, protocol) in variants.items()
    )


@pytest.mark.parametrize("n_unrelated", [1, 1_000_000])
def test_harmonises_spellings_regardless_of_unrelated_row_count(spark, n_unrelated):
    counts = {
        "Agar pad": 200,
        "agar pad, warm": 15,
        "agar pad warm still": 1,
        "agar block": 30,
        "Resin": n_unrelated,
    }
    spellings_df = create_df(
        spark,
        "field string, value string, count bigint",
        [("f", *entry) for entry in counts.items()],
    )
    changed_df = harmonise_spellings(spellings_df).filter("value <> harmonised")
    assert set(rows(changed_df, "value", "harmonised")) == {
        (value, "Agar pad") for value in counts if "warm" in value
    }


def test_protocol_clustering_assigns_all_images_to_few_clusters(spark, odd_dir):
    clustered = models.cluster_imaging_protocols(spark, odd_dir).collect()
    assert sum(row.n_images for row in clustered) == len(
        read_table_rows(odd_dir, "images")
    )
    assert 1 < len({row.protocol for row in clustered}) < len(clustered) / 5


def test_links_files_with_masked_sample_ids_to_correct_images(spark, medium_dir):
    files = read_table_rows(medium_dir, "image_files")
    image_keys = {
        row["seq"]: (row["sample_id"], row["area"], row["objective"])
        for row in read_table_rows(medium_dir, "images")
    }
    known_keys = set(image_keys.values())
    masked_keys = {}
    for file in random.Random(0).sample(files, 400):
        match = re.match(r"Stack-([0-9]+)-([^-]+)-([^_]+)_", file["filename"] or "")
        if match and match.groups() in known_keys:
            masked_keys[file["seq"]] = match.groups()
            file["filename"] = (
                file["filename"].replace(match[1], "") if len(masked_keys) % 2 else None
            )
    links = link_unparsed_files(
        listing(spark, *files), read_table(spark, medium_dir, "images")
    ).collect()
    outcomes = [
        (image_keys.get(link.image_seq) == masked_keys[link.seq], link.confidence or 0)
        for link in links
        if link.seq in masked_keys
    ]
    assert len(outcomes) == len(masked_keys) > 300
    assert mean(is_correct for is_correct, _ in outcomes) > 0.9
    assert mean(
        confidence - is_correct for is_correct, confidence in outcomes
    ) == pytest.approx(0, abs=0.05)


def test_linkage_returns_one_row_per_unparsed_file(spark, odd_dir):
    files = read_table_rows(odd_dir, "image_files")
    unparsed_seqs = [
        file["seq"]
        for file in files
        if not re.match(r"Stack-[0-9]+-[^-]+-[^_]+_", file["filename"] or "")
    ]
    assert values(models.link_unparsed_legacy_files(spark, odd_dir), "seq") == Counter(
        unparsed_seqs
    )
