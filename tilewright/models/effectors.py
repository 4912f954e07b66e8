"""Detect stochastic effectors missing from the denylist based on their imaging patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.operators.groups import with_group_summary
from tilewright.operators.patterns import PatternList
from tilewright.sources.scratch import checkpoint

_FEATURE_COLUMNS = ("area", "objective", "tile")

# Class-neutral pseudocount added to each feature combination so that rare combinations carry little weight.
_SMOOTHING_IMAGES = 50

# Images of one slide are correlated, so n images have an effective sample size of 40 n / (n + 200), initially n / 5.
_MAX_REFERENCE_EFFECTORS = 40
_HALF_WEIGHT_IMAGES = 200


def _class_sums(prefix: str) -> list[Column]:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {prefix}_{name}")
        for name in ("listed", "unlisted")
    ]


def score_effectors(images: DataFrame, denylist: PatternList) -> DataFrame:
    """Score from 0 to 1 how closely each effector's area, objective and tile distribution matches denylisted effectors.

    Uses leave-one-out naive Bayes: each effector's own counts are subtracted from the totals before it is scored, so
    its own denylist status does not leak into its score.
    """
    counts = (
        images.filter("effector IS NOT NULL")
        .groupBy("effector", *_FEATURE_COLUMNS)
        .agg(F.expr("count(*) AS n"))
    )
    flagged = denylist.flag(counts, "effector", "is_listed")
    class_counts = checkpoint(
        flagged.selectExpr(
            "*", "if(is_listed, n, 0) AS listed", "if(is_listed, 0, n) AS unlisted"
        )
    )
    total_listed, total_unlisted = class_counts.agg(*_class_sums("all")).first()
    class_counts = with_group_summary(
        class_counts, _FEATURE_COLUMNS, *_class_sums("kind"), spread_by=["effector"]
    )
    class_counts = with_group_summary(
        checkpoint(class_counts),
        ["effector"],
        *_class_sums("own"),
        spread_by=_FEATURE_COLUMNS,
    )

    prior_sql = f"({total_listed} - own_listed + 1) / ({total_listed + total_unlisted} - own_listed - own_unlisted + 2)"
    log_ratio_sql = f"""ln((kind_listed - listed) / prior + {_SMOOTHING_IMAGES})
                    - ln((kind_unlisted - unlisted) / (1 - prior) + {_SMOOTHING_IMAGES})"""
    # Sum as decimals so that the result does not depend on aggregation order.
    total_log_ratio_sql = f"double(sum(CAST(n * ({log_ratio_sql}) AS decimal(28, 9))))"
    score_sql = f"1 / (1 + exp(-{total_log_ratio_sql} * {_MAX_REFERENCE_EFFECTORS} / (sum(n) + {_HALF_WEIGHT_IMAGES})))"
    return (
        class_counts.withColumn("prior", F.expr(prior_sql))
        .groupBy("effector")
        .agg(
            F.expr("sum(n) AS n_images"),
            F.expr("bool_or(is_listed) AS is_listed"),
            F.expr(f"{score_sql} AS score"),
        )
    )
