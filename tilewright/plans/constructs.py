"""Maintain the construct table, which maps each line to its two halves (AD and DBD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.predicates import has_both_constructs, is_valid_construct
from tilewright.functions.text import normalize_alphanumeric
from tilewright.operators.graphs import connected_components
from tilewright.operators.groups import mode_per_key, last_per_key
from tilewright.operators.joins import join_on
from tilewright.operators.ordering import number_rows, with_lead_lag
from tilewright.operators.similarity import join_within_one_edit
from tilewright.plans.curation import select_construct_columns
from tilewright.schema import CONSTRUCT_FIELDS
from tilewright.sources.scratch import tabulate

FIX_COLUMNS = ("symbol", *CONSTRUCT_FIELDS, "fix_id", "fixed_at", "withdrawn")


def get_loadable_names(constructs_df: DataFrame) -> DataFrame:
    """Return each distinct ``publishing_name`` that has a row with both constructs, flagged ``is_listed`` for joins."""
    complete_df = constructs_df.filter(has_both_constructs())
    return complete_df.selectExpr(
        "symbol AS publishing_name", "true AS is_listed"
    ).distinct()


def flag_loadable_fixes(fixes_df: DataFrame) -> DataFrame:
    """Return fixes with a non-null symbol, with ``is_loadable`` indicating whether the line can load after the fix."""
    is_loadable = (F.expr("NOT withdrawn") & has_both_constructs()).alias("is_loadable")
    named_df = fixes_df.filter("symbol IS NOT NULL").withColumnRenamed(
        "symbol", "publishing_name"
    )
    return named_df.select("publishing_name", "fixed_at", "fix_id", is_loadable)


def init_construct_state(constructs_df: DataFrame) -> DataFrame:
    """Convert a construct table into the initial state that fixes are merged into."""
    fix_defaults = [
        "bigint(NULL) AS fix_id",
        "timestamp(NULL) AS fixed_at",
        "false AS withdrawn",
    ]
    return select_construct_columns(constructs_df).selectExpr(
        "symbol", *CONSTRUCT_FIELDS, *fix_defaults
    )


def merge_fixes(state_df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Upsert fixes into the state, replacing all of a symbol's rows with its latest fix.

    The state retains each symbol's latest fix, including withdrawals as tombstones. A late-arriving older fix is
    therefore ignored, and merging is idempotent and order-independent.
    """
    all_fixes_df = state_df.filter("fix_id IS NOT NULL").unionByName(
        fixes_df.filter("symbol IS NOT NULL").select(*FIX_COLUMNS)
    )
    latest_fixes_df = last_per_key(all_fixes_df, ["symbol"], ["fixed_at", "fix_id"])
    unchanged_df = join_on(
        state_df.filter("fix_id IS NULL"),
        all_fixes_df.select("symbol").distinct(),
        ["symbol"],
        "left_anti",
    )
    return unchanged_df.unionByName(latest_fixes_df)


def get_current_constructs(state_df: DataFrame) -> DataFrame:
    """Return the state's non-withdrawn constructs, with the ``fix_id`` of each corrected row."""
    return state_df.filter("NOT withdrawn").drop("fixed_at", "withdrawn")


def apply_fixes(constructs_df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Return the construct table after applying the inserts, updates and withdrawals in ``fixes_df``."""
    return get_current_constructs(
        merge_fixes(init_construct_state(constructs_df), fixes_df)
    )


def build_version_history(fixes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's constructs. No-op fixes do not create a new version."""
    distinct_df = fixes_df.filter("symbol IS NOT NULL").select(*FIX_COLUMNS).distinct()
    numbered_df = number_rows(distinct_df, ["symbol", "fixed_at", "fix_id"], "step")
    tracked_fields = F.struct("symbol", *CONSTRUCT_FIELDS, "withdrawn")
    changes_df = with_lead_lag(
        numbered_df, [], "step", -1, {"before": tracked_fields}
    ).filter(~tracked_fields.eqNullSafe(F.col("before")))
    versions_df = number_rows(
        changes_df.drop("before"), ["step"], "version_no", within=["symbol"], start=1
    )
    return with_lead_lag(
        versions_df, ["symbol"], "version_no", 1, {"valid_to": F.col("fixed_at")}
    ).selectExpr(
        "symbol",
        "version_no",
        "fix_id",
        *CONSTRUCT_FIELDS,
        "withdrawn",
        "fixed_at AS valid_from",
        "valid_to",
    )


def count_images_per_name(images_df: DataFrame) -> DataFrame:
    """Count the images for each ``publishing_name`` as ``n_images``."""
    return images_df.groupBy("publishing_name").agg(F.expr("count(*) AS n_images"))


def _with_normalised_form(df: DataFrame, column: str, output_col: str) -> DataFrame:
    return df.filter(f"{column} RLIKE '[A-Za-z0-9]'").withColumn(
        output_col, normalize_alphanumeric(column)
    )


def suggest_symbols(images_df: DataFrame, constructs_df: DataFrame) -> DataFrame:
    """Suggest all symbols within edit distance 1 of each imaged name that is missing from the construct table.

    Case, spaces and punctuation do not count toward the ``distance``.
    """
    symbols_df = constructs_df.select("symbol").distinct()
    # Materialise the counts, or the planner would push the join and filters below the aggregate and run them per image.
    image_counts_df = tabulate(count_images_per_name(images_df))
    # Force a sort-merge join: symbols compress so well that the planner would broadcast millions of them.
    unmatched_df = image_counts_df.join(
        symbols_df.hint("merge"), F.expr("publishing_name = symbol"), "left_anti"
    )
    names_df = _with_normalised_form(unmatched_df, "publishing_name", "plain_name")
    matches_df = join_within_one_edit(
        names_df,
        "plain_name",
        _with_normalised_form(symbols_df, "symbol", "plain_symbol"),
        "plain_symbol",
    )
    return matches_df.select("publishing_name", "symbol", "distance", "n_images")


def _unpivot_sides(
    df: DataFrame, name_col: str, ad_col: str, dbd_col: str, value_col: str
) -> DataFrame:
    stack_sql = f"stack(2, 'ad', {ad_col}, 'dbd', {dbd_col}) AS (side, {value_col})"
    return df.selectExpr(f"{name_col} AS publishing_name", stack_sql).dropna()


def suggest_constructs(images_df: DataFrame, constructs_df: DataFrame) -> DataFrame:
    """For each missing construct, suggest the most common one among lines with the same stock on the same side."""
    half_keys = ["publishing_name", "side"]
    stock_counts_df = (
        _unpivot_sides(images_df, "publishing_name", "ad", "dbd", "stock")
        .groupBy(*half_keys, "stock")
        .count()
    )
    stocks_df = mode_per_key(stock_counts_df, half_keys, "stock").select(
        *half_keys, "stock"
    )
    known_df = (
        _unpivot_sides(constructs_df, "symbol", *CONSTRUCT_FIELDS, "suggestion")
        .filter(is_valid_construct("suggestion"))
        .distinct()
    )
    halves_df = join_on(stocks_df, known_df, half_keys)
    votes_df = (
        halves_df.filter("suggestion IS NOT NULL")
        .groupBy("side", "stock", "suggestion")
        .count()
    )
    missing_df = halves_df.filter("suggestion IS NULL").drop("suggestion")
    return join_on(
        missing_df,
        mode_per_key(votes_df, ["side", "stock"], "suggestion"),
        ["side", "stock"],
        "inner",
    ).selectExpr(
        *half_keys,
        "stock",
        "suggestion",
        "count AS n_votes",
        "count / total AS vote_share",
    )


def find_same_construct_lines(
    constructs_df: DataFrame, images_df: DataFrame
) -> DataFrame:
    """Find construct pairs shared by multiple symbols, with those symbols and their total image count."""
    lines_df = (
        select_construct_columns(constructs_df)
        .filter(has_both_constructs())
        .filter("symbol IS NOT NULL")
        .distinct()
    )
    with_counts_df = join_on(
        lines_df,
        count_images_per_name(images_df).toDF("symbol", "n_images"),
        ["symbol"],
    )
    return (
        with_counts_df.groupBy(*CONSTRUCT_FIELDS)
        .agg(
            F.expr("sort_array(collect_list(symbol)) AS symbols"),
            F.expr("count(*) AS n_symbols"),
            F.expr("coalesce(sum(n_images), 0) AS n_images"),
        )
        .filter("n_symbols > 1")
    )


def find_construct_families(constructs_df: DataFrame) -> DataFrame:
    """Group symbols into connected components, linking those that share a construct on the same side."""
    halves_df = constructs_df.filter("symbol IS NOT NULL").unpivot(
        "symbol", list(CONSTRUCT_FIELDS), "side", "construct"
    )
    link_key = F.when(
        is_valid_construct("construct"), F.concat_ws(":", "side", "construct")
    )
    edges_df = halves_df.select(F.expr("symbol AS node"), link_key.alias("link"))
    return connected_components(edges_df).toDF("symbol", "family_name", "family_size")
