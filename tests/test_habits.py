"""Tests for anomaly scoring on low-cardinality columns with many value combinations. All data is synthetic."""

import math

import pytest

from tests.comparison import rows
from tests.sessions import settings
from tilewright.plans.habits import SCORED_COLUMNS, score_anomalies


@pytest.mark.parametrize("threshold", ["2k", "-1"])
def test_scoring_shuffles_images_only_when_values_cannot_be_broadcast(
    spark, capsys, threshold
):
    digit_exprs = [
        f"nullif(string(id DIV {4**i} % 4), '0') AS {column}"
        for i, column in enumerate(SCORED_COLUMNS)
    ]
    images_df = spark.range(4**6, numPartitions=2).selectExpr(
        "id AS seq", "'d' AS doi", *digit_exprs
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        scores_df = score_anomalies(images_df)
        scores_df.explain()
        (((score, rarest_column), n_images),) = rows(
            scores_df, "score", "rarest_column"
        ).items()
    assert (score, rarest_column, n_images) == (
        pytest.approx(6 * math.log(4)),
        "gender",
        4**6,
    )
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (
        threshold == "-1"
    )
