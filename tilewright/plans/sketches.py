"""Compact sketches that answer approximate queries about a snapshot without rescanning it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.dates import whole_seconds
from tilewright.operators.membership import probe_bloom_filter
from tilewright.plans.snapshots import union_snapshots

SKETCH_SCHEMA = "doi string, n_rows bigint, specimens binary"

# 2**14 registers take 16 kB and have a standard error of 0.8%.
_LOG_REGISTERS = 14

# Percentiles to estimate. The maximum relative rank error is 1 / accuracy.
_PERCENTILES = (50, 90, 99)
_QUANTILE_ACCURACY = 1000


def build_specimen_sketches(images: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of specimen IDs per publication. Sketches can be merged across snapshots."""
    # hll_sketch_agg ignores empty strings, so prefix every ID with a character.
    sketch = F.expr(
        f"hll_sketch_agg(concat('#', sample_id), {_LOG_REGISTERS}) AS specimens"
    )
    return (
        images.select("doi", "sample_id")
        .dropna()
        .groupBy("doi")
        .agg(F.expr("count(*) AS n_rows"), sketch)
    )


def estimate_specimens(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Estimate distinct specimens per publication from two snapshots' sketches, for each snapshot and their union.

    The row with a null DOI holds the grand total.
    """
    estimate_filters = {
        "est_current": "is_current",
        "est_previous": "NOT is_current",
        "est_either": "true",
    }
    estimates = [F.expr("coalesce(sum(n_rows), 0) AS n_rows")] + [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(specimens) FILTER (WHERE {predicate})) AS {name}"
        )
        for name, predicate in estimate_filters.items()
    ]
    sketches = union_snapshots(current, previous, ["doi", "n_rows", "specimens"])
    return (
        sketches.groupBy("doi")
        .agg(*estimates)
        .unionByName(sketches.agg(*estimates), allowMissingColumns=True)
    )


def summarise_imaging_durations(images: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of slide imaging duration per publication.

    A slide's duration is the number of seconds between its first and last image.
    """
    duration = whole_seconds(
        F.expr("unix_micros(max(captured_at)) - unix_micros(min(captured_at))")
    )
    timestamped = images.dropna(subset=["doi", "slide_code", "captured_at"])
    slides = timestamped.groupBy("doi", "slide_code").agg(duration.alias("span"))
    quantiles = F.percentile_approx(
        "span", [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return slides.groupBy("doi").agg(
        F.expr("count(*) AS n_slides"),
        F.expr("max(span) AS max_seconds"),
        *(
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(_PERCENTILES)
        ),
    )


def flag_maybe_seen_specimens(images: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each specimen with ``maybe_seen``, which is false only if it is definitely not in ``bloom_filter``."""
    specimens = (
        images.filter("sample_id IS NOT NULL")
        .groupBy("sample_id")
        .agg(F.expr("count(*) AS n_images"))
    )
    return probe_bloom_filter(specimens, "sample_id", bloom_filter, "maybe_seen")
