"""Impute an image's area or publication from similar images.

The model is a decision list. A *context* is a set of feature columns; for each combination of their values, the model
stores the most frequent training label. Each row gets the label of its highest-confidence matching rule. Training takes
two aggregations regardless of the number of labels.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.predicates import null_as_false
from tilewright.operators.groups import mode_per_key
from tilewright.operators.joins import enrich
from tilewright.sources.scratch import tabulate
from tilewright.vocabulary import AREAS

_AREA_CONTEXTS = (("tile",), ("tile", "objective"))

# A line usually belongs to one publication. For controls and new lines, the lab protocol is a better predictor.
_DOI_CONTEXTS = (
    ("publishing_name",),
    ("effector", "mounting_protocol", "age"),
    ("effector",),
)


def _learn_rules(
    training_df: DataFrame, label_col: str, contexts: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the most frequent label per ``context`` and value combination. Context '' holds the global mode."""
    columns = sorted({column for context in contexts for column in context})
    grouping_sql = ", ".join(
        f"if(grouping({column}) = 0, '{column}', NULL)" for column in columns
    )
    counts = training_df.groupingSets(
        [[*context, label_col] for context in (*contexts, ())], *columns, label_col
    ).agg(
        F.expr(f"concat_ws(',', {grouping_sql}) AS context"),
        F.expr("count(*) AS count"),
    )
    # Laplace smoothing prevents a combination seen only once from getting full confidence.
    rule_sql = f"struct((count + 1) / (total + 2) AS confidence, total, {label_col} AS guess) AS rule"
    return mode_per_key(counts, ["context", *columns], label_col).selectExpr(
        "context", *columns, rule_sql
    )


def impute(
    df: DataFrame,
    is_training: Column,
    label_col: str,
    contexts: Sequence[Sequence[str]],
) -> DataFrame:
    """Learn ``label_col`` from the training rows and return ``seq``, ``guess`` and ``confidence`` for all other rows.

    The result is empty if there are no training rows.
    """
    rules = tabulate(_learn_rules(df.filter(is_training), label_col, contexts))
    fallback_rule = rules.filter("context = ''").select("rule").scalar()
    inference_df = df.filter(~null_as_false(is_training))
    columns = sorted({column for context in contexts for column in context})
    combinations = inference_df.select(*columns).distinct()
    for index, context in enumerate(contexts):
        context_rules = rules.filter(f"context = '{','.join(sorted(context))}'")
        combinations = enrich(
            combinations,
            context_rules.selectExpr(*context, f"rule AS rule_{index}"),
            context,
        )
    best_rule = F.array_max(
        F.array(*(f"rule_{index}" for index in range(len(contexts))))
    )
    with_rule = combinations.withColumn(
        "rule", F.coalesce(best_rule, fallback_rule)
    ).filter("rule IS NOT NULL")
    predictions = with_rule.select(*columns, "rule.guess", "rule.confidence")
    return enrich(
        inference_df.select("seq", *columns), predictions, columns, "inner"
    ).select("seq", "guess", "confidence")


def predict_area(images: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Classify each image outside the training set as brain or nerve cord.

    Trains on images captured before ``training_cutoff`` that have a valid area.
    """
    is_training = (F.col("captured_at") < training_cutoff) & F.col("area").isin(*AREAS)
    return impute(images, is_training, "area", _AREA_CONTEXTS).toDF(
        "seq", "predicted_area", "confidence"
    )


def suggest_doi(images: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Suggest a publication DOI for each image outside the training set.

    Trains on images captured before ``training_cutoff`` that have a DOI.
    """
    is_training = (F.col("captured_at") < training_cutoff) & F.isnotnull("doi")
    return impute(images, is_training, "doi", _DOI_CONTEXTS).toDF(
        "seq", "suggested_doi", "confidence"
    )
