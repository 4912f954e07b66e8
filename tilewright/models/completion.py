"""Predict from a slide's first tile whether its tile set will eventually be complete."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.predicates import null_as_false
from tilewright.operators.groups import first_per_key, has_all_tokens
from tilewright.plans.curation import select_brain_tiles
from tilewright.sources.scratch import checkpoint
from tilewright.vocabulary import REQUIRED_TILES

FEATURES = ["doi", "effector", "mounting_protocol", "age", "gender", "objective_name"]

# Feature hashing keeps the model size fixed regardless of feature cardinality.
_N_WEIGHTS = 2**14

# L2 regularisation, equivalent to a zero-mean Gaussian prior with variance 1/4 on each weight.
_PRIOR_PRECISION = 4.0


def predict_completion(images: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on slides started before ``training_cutoff``; predict ``probability`` for the rest."""
    tiles = select_brain_tiles(images).select(
        "slide_code", "seq", "tile", "captured_at", *FEATURES
    )
    first_tiles = first_per_key(
        tiles,
        ["slide_code"],
        ["seq"],
        has_all_tokens("tile", REQUIRED_TILES).alias("is_complete"),
    )
    slides = checkpoint(
        first_tiles.withColumn(
            "is_training", null_as_false(F.col("captured_at") < training_cutoff)
        )
    )
    training_df = slides.filter("is_training")
    inference_df = slides.filter("NOT is_training")

    n_slides, n_complete = training_df.selectExpr(
        "count(*)", "count_if(is_complete)"
    ).first()
    if n_complete in (0, n_slides):
        return inference_df.select(
            "slide_code",
            "is_complete",
            F.lit((n_complete + 1) / (n_slides + 2)).alias("probability"),
        )

    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_N_WEIGHTS
    )
    weighted_examples = training_df.groupBy(
        *FEATURES, F.expr("double(is_complete) AS label")
    ).count()
    reg_param = _PRIOR_PRECISION / n_slides
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    model = estimator.fit(checkpoint(hasher.transform(weighted_examples)))
    # Floating-point sums across partitions vary slightly between runs; round to six decimals for reproducibility.
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    return model.transform(hasher.transform(inference_df)).select(
        "slide_code", "is_complete", probability
    )
