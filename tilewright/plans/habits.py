"""Association rule mining for lab protocols and anomaly scoring for image metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.groups import first_per_key, union_tagged
from tilewright.operators.joins import enrich, join_on
from tilewright.sources.scratch import checkpoint, tabulate

RULE_COLUMNS = ("doi", "effector", "mounting_protocol", "age", "gender")
SCORED_COLUMNS = (
    "gender",
    "area",
    "age",
    "effector",
    "objective_name",
    "mounting_protocol",
)


def mine_protocol_rules(
    images: DataFrame,
    min_slides: int = 5,
    support_divisor: int = 500,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine association rules over slide attributes, with up to four antecedent items and one consequent.

    Each slide is represented by its first image. A rule needs at least ``min_slides`` slides and a support of at
    least ``1 / support_divisor``. A slide has one value per column, so a single cube counts every itemset without
    candidate generation.
    """
    slide_images = images.filter("slide_code IS NOT NULL")
    variants = slide_images.groupBy("slide_code", *RULE_COLUMNS).agg(
        F.expr("min(seq) AS seq")
    )
    profiles = checkpoint(
        first_per_key(variants, ["slide_code"], ["seq"]).groupBy(*RULE_COLUMNS).count()
    )
    total_slides = profiles.agg(F.expr("coalesce(sum(count), 0)")).first()[0]

    is_itemset = " AND ".join(
        f"(grouping({column}) = 1 OR {column} IS NOT NULL)" for column in RULE_COLUMNS
    )
    itemset_counts = profiles.cube(*RULE_COLUMNS).agg(
        F.expr("sum(count) AS n_slides"), F.expr(f"{is_itemset} AS is_set")
    )
    # Each of the 32 grouping sets has at most ``support_divisor`` frequent itemsets, which bounds the broadcasts below.
    is_frequent = f"is_set AND n_slides >= {min_slides} AND n_slides * {support_divisor} >= {total_slides}"
    frequent_itemsets = checkpoint(itemset_counts.filter(is_frequent).drop("is_set"))

    stack_args = ", ".join(f"'{column}', {column}" for column in RULE_COLUMNS)
    antecedent_columns = [f"given_{column}" for column in RULE_COLUMNS]
    antecedent_exprs = [
        f"if(then_column = '{column}', NULL, {column}) AS given_{column}"
        for column in RULE_COLUMNS
    ]
    candidate_rules = (
        frequent_itemsets.selectExpr(
            "*",
            f"stack({len(RULE_COLUMNS)}, {stack_args}) AS (then_column, then_value)",
        )
        .filter("then_value IS NOT NULL")
        .selectExpr(*antecedent_exprs, "then_column", "then_value", "n_slides")
    )
    has_antecedent = f"coalesce({', '.join(antecedent_columns)}) IS NOT NULL"
    consequent_counts = candidate_rules.filter(f"NOT {has_antecedent}").selectExpr(
        "then_column", "then_value", "n_slides AS n_then"
    )
    rules = join_on(
        candidate_rules.filter(has_antecedent),
        F.broadcast(frequent_itemsets.toDF(*antecedent_columns, "n_given")),
        antecedent_columns,
        "inner",
    )
    return (
        join_on(
            rules,
            F.broadcast(consequent_counts),
            ["then_column", "then_value"],
            "inner",
        )
        .withColumn("confidence", F.expr("n_slides / n_given"))
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("lift", F.expr(f"confidence * {total_slides} / n_then"))
        .drop("n_given", "n_then")
    )


def score_anomalies(images: DataFrame) -> DataFrame:
    """Compute the surprisal of each image's metadata within its publication, in nats, and report its rarest column.

    Value counts are computed per column and joined back to the images. Unlike counts of value combinations, these
    stay small, so the images are shuffled only if a column's cardinality is too high to broadcast.
    """
    df = images.filter("doi IS NOT NULL").select("seq", "doi", *SCORED_COLUMNS)
    counts_by_column = {
        column: df.groupBy("doi", F.col(column).alias("value")).count()
        for column in SCORED_COLUMNS
    }
    counts = tabulate(
        union_tagged({**counts_by_column, "doi": df.groupBy("doi").count()}, "counted"),
        partition_by=["counted"],
    )
    df = enrich(
        df,
        counts.filter("counted = 'doi'").selectExpr("doi", "count AS total"),
        ["doi"],
        "inner",
    )
    for column in SCORED_COLUMNS:
        value_counts = counts.filter(f"counted = '{column}'").selectExpr(
            "doi", f"value AS {column}", f"count AS n_{column}"
        )
        df = enrich(df, value_counts, ["doi", column], "inner").drop(column)
    count_columns = [f"n_{column}" for column in SCORED_COLUMNS]
    # Sum in ascending order so the same frequencies give the same floating-point score regardless of column order.
    surprisals = F.sort_array(
        F.array(
            *(F.expr(f"ln(total / {count_column})") for count_column in count_columns)
        )
    ).alias("nats")
    score = " + ".join(f"nats[{i}]" for i in range(len(SCORED_COLUMNS)))
    rarest_column = F.coalesce(
        *(
            F.when(F.col(count_column) == F.least(*count_columns), column)
            for count_column, column in zip(count_columns, SCORED_COLUMNS)
        )
    )
    scored = df.select("seq", surprisals, rarest_column.alias("rarest_column"))
    return scored.selectExpr("seq", f"{score} AS score", "rarest_column")
