"""Mix sources to target weights and assign them to output shards with a multivariate hypergeometric splitting tree.

Each source's documents are hashed into blocks, which are reshuffled every epoch. A source's quota is the exact number
of blocks, in that order, needed to reach its target. The root of a binary tree over the shards holds all quotas, and
each node passes a multivariate hypergeometric sample of its blocks to its left child. The shards therefore get
disjoint, equally sized sets of blocks, mixed as in a global shuffle. Each shard then shuffles its own rows.

Executors run only built-in functions. Planning uses ids and sizes, so texts are not shuffled until the plan is final.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.llm.expressions import let
from tilewright.llm.frames import join_source_rows, materialize, whole_row_key
from tilewright.operators.joins import join_on

# A mix is defined over a limited set of named sources: a single task computes their targets, the source table is
# broadcast, and each tree node holds an entry per source.
MAX_SOURCES = 100_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STRATUM_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def _exclusive_running_sum(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _hash_to_uniform(*seeds: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2**52


def sample_hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws without replacement, deterministically for a given ``seed``.

    Uses the Gumbel-max trick, deriving each outcome's weight from the ratio of consecutive probabilities. By
    Hoeffding's bound, the truncated tails have a total probability below 1e-21.
    """
    mean = n_successes.cast("double") * n_draws / F.greatest(population, F.lit(1))
    max_deviation = 5 * F.sqrt(F.least(n_successes, n_draws))
    low = F.greatest(
        F.lit(0), n_successes + n_draws - population, F.floor(mean - max_deviation)
    )
    high = F.least(n_successes, n_draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, best_key: Column, best: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            best_key.alias("key"),
            best.cast("bigint").alias("best"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        gumbel_key = acc["log_weight"] - F.log(-F.log(_hash_to_uniform(seed, k)))
        pmf_ratio = (
            (n_successes - k)
            / (k + 1)
            * (n_draws - k)
            / (population - n_successes - n_draws + k + 1)
        )
        best = F.when(gumbel_key > acc["key"], k).otherwise(acc["best"])
        return make_state(
            acc["log_weight"] + F.log(pmf_ratio),
            F.greatest(gumbel_key, acc["key"]),
            best,
        )

    return F.aggregate(
        F.sequence(low, high),
        make_state(F.lit(0.0), F.lit(-math.inf), low),
        update_state,
    )["best"]


def _make_source_range(source_no: Column, first: Column, n: Column) -> Column:
    return F.struct(
        source_no.alias("source_no"), first.cast("bigint").alias("first"), n.alias("n")
    )


def _split_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each tree node in two. A node covers ``width`` shards starting at ``shard``, with a range per source."""
    ranges = F.col("held")
    shard = F.col("shard")
    width = F.col("width")
    total = F.aggregate(ranges["n"], F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    left_width = F.expr("width DIV 2")
    left_total = F.expr("total DIV width") * left_width + F.least(
        F.col("total") % width, left_width
    )

    def make_state(
        population: Column, remaining_draws: Column, left_counts: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            left_counts.alias("taken"),
        )

    def sample_source(acc: Column, source: Column) -> Column:
        def update_state(n: Column) -> Column:
            return make_state(
                acc["population"] - source["n"],
                acc["wanted"] - n,
                F.array_append(acc["taken"], n),
            )

        draw_seed = F.xxhash64(F.lit(seed), shard, width, source["source_no"])
        return let(
            sample_hypergeometric(
                acc["population"], source["n"], acc["wanted"], draw_seed
            ),
            update_state,
        )

    def make_child(
        first_shard: Column, n_shards: Column, child_ranges: Column
    ) -> Column:
        non_empty = F.filter(child_ranges, lambda source: source["n"] > 0)
        return F.struct(
            first_shard.alias("shard"), n_shards.alias("width"), non_empty.alias("held")
        )

    left_counts = F.aggregate(
        ranges,
        make_state(F.col("total"), left_total, F.array().cast("array<bigint>")),
        sample_source,
    )["taken"]
    sampled = nodes.withColumn("total", total).withColumn("taken", left_counts)
    left = F.zip_with(
        ranges, "taken", lambda s, n: _make_source_range(s["source_no"], s["first"], n)
    )
    right = F.zip_with(
        ranges,
        "taken",
        lambda s, n: _make_source_range(s["source_no"], s["first"] + n, s["n"] - n),
    )
    children = F.array(
        make_child(shard, left_width, left),
        make_child(shard + left_width, width - left_width, right),
    )
    return sampled.select(F.inline(children)).filter("width > 0")


def assign_draws_to_shards(
    quotas: DataFrame, n_shards: int, seed: int = 0
) -> DataFrame:
    """Assign a ``shard`` to each ``draw`` in ``[0, quota)`` per ``source_no``; shards differ by at most one draw."""
    root_ranges = F.sort_array(
        F.collect_list(_make_source_range(F.col("source_no"), F.lit(0), F.col("quota")))
    )
    nodes = quotas.agg(
        F.expr("0L AS shard"),
        F.expr(f"{n_shards}L AS width"),
        root_ranges.alias("held"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_shard_ranges(nodes, seed)
        if level % 6 == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    ranges = nodes.select("shard", F.inline("held"))
    return ranges.selectExpr(
        "source_no", "explode(sequence(first, first + n - 1)) AS draw", "shard"
    )


def _get_source_weight(weights: Weights) -> Column:
    if any(
        weight < 0
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ):
        raise ValueError("weights cannot be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


def _with_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``weight`` times a common level, up to the source's cap."""
    global_window = Window.partitionBy()
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighted = numbered.withColumn("weight", _get_source_weight(weights))
    weighted = weighted.withColumn(
        "cap", F.expr(f"if(weight > 0, {max_epochs} * source_size, 0)")
    )
    # Sources reach their caps in this order. Assuming only the preceding ones are capped never overestimates the level.
    cap_order = [F.expr("try_divide(cap, weight)"), "source_no"]
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("cap", [], cap_order)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", [], cap_order
    )
    levels = weighted.withColumn(
        "level", F.coalesce(F.try_divide(remaining_words, remaining_weight), F.lit(0.0))
    )
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight") * F.max("level").over(global_window),
    )
    return levels.withColumn("target", target).drop("cap", "level")


def _replicate_rows(rows: DataFrame, task_copies: int, has_skew: bool) -> DataFrame:
    """Repeat each distinct row ``count`` times, numbered by ``copy``. Skewed rows expand in chunks across tasks."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, count, {task_copies}L)) AS first_copy"
    )
    if has_skew:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, "key", "first_copy")
    copy_expr = f"explode(sequence(first_copy, least(first_copy + {task_copies - 1}, count))) AS copy"
    return chunks.selectExpr("* EXCEPT (first_copy)", copy_expr)


def _sample_blocks(members: DataFrame, seed: int) -> DataFrame:
    """Sample blocks up to each target, numbered by ``draw``; ``room`` is the word budget left before each block."""
    blocks = members.filter("size > 0 AND round(target) > 0").groupBy(
        "source_no", "source_size", "target", "block"
    )
    permuted = (
        blocks.agg(F.sum("size").alias("words"))
        .selectExpr(
            "*", "explode(sequence(0, ceil(target / source_size) - 1)) AS epoch"
        )
        .selectExpr("*", f"xxhash64({seed}, source_no, epoch, block) AS ticket")
        .selectExpr("*", f"shiftright(ticket, {64 - _STRATUM_BITS}) AS stratum")
    )
    # Compute running totals in two levels, so each window partition holds only a small fraction of a large source.
    keys = ["source_no", "epoch", "stratum"]
    order_by = ["ticket", "block"]
    stratum_totals = permuted.groupBy(*keys).agg(
        F.sum("words").alias("words"), F.count("*").alias("n")
    )
    offsets = (
        _exclusive_running_sum(name, keys[:1], keys[1:]).alias(f"{name}_before")
        for name in ("words", "n")
    )
    with_offsets = permuted.join(stratum_totals.select(*keys, *offsets), keys)
    draw = F.col("n_before") + _exclusive_running_sum(F.lit(1), keys, order_by)
    word_budget = F.expr(
        "bigint(round(target)) - words_before"
    ) - _exclusive_running_sum("words", keys, order_by)
    return with_offsets.select(
        "source_no", "block", "epoch", draw.alias("draw"), word_budget.alias("room")
    ).filter("room > 0")


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for ``docs``.

    ``members`` has one row per input row. ``draws`` has one row per occurrence in the mix, with its ``shard``, its
    ``position`` in that shard and the ``n_words`` sampled: the row's size, or less for the row that reaches its
    source's target. ``has_crowd`` flags skew: some row has more duplicates than one task should process.
    """

    docs: DataFrame
    members: DataFrame
    draws: DataFrame
    has_crowd: bool

    def usage(self) -> DataFrame:
        """Report ``doc_id``, ``size``, words ``taken`` and the source's ``source_size`` and ``target`` per input row."""
        row_usage = self.draws.groupBy("key", "copy").agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("shard", "position"))).alias("places"),
        )
        return self.members.join(row_usage, ["key", "copy"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(places, array()) AS places",
        )

    def placed_rows(self) -> DataFrame:
        """Return sorted ``(shard, position, row)`` records, each shard within one partition; ``row`` is the input row.

        Texts are never truncated: the row that reaches its source's target is included in full if at least half of
        its words were sampled.
        """
        included = self.draws.filter("2 * n_words >= size").select(
            "key", "shard", "position"
        )
        joined = materialize(
            join_source_rows(included, self.docs, self.has_crowd).select(
                "shard", "position", "row"
            )
        )
        return joined.repartitionByRange("shard").sortWithinPartitions(
            "shard", "position"
        )

    def rows(self) -> DataFrame:
        """Return ``placed_rows`` with only the input columns; a row sampled twice appears twice."""
        return self.placed_rows().select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_docs: int = 16,
    shard_words: int = 2**21,
    seed: int = 0,
    task_copies: int = 2**16,
) -> MixPlan:
    """Plan a weighted mix totalling ``share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over the sources in
    code point order, nulls last. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed among the others.

    Null is treated as its own source. Null and blank texts have size 0 and are never sampled. Rows with null or
    duplicate ids and duplicate rows are treated as ordinary documents, and other columns are passed through. Empty
    input produces an empty mix. The plan depends only on the rows and ``seed``, not on row order or partitioning. A row
    with more than ``task_copies`` duplicates is spread across several tasks, which does not affect the result.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes = docs.select(
        whole_row_key(docs).alias("key"), "source", word_count.alias("size")
    )
    doc_counts = materialize(doc_sizes.groupBy("key", "source", "size").count())
    totals = F.expr("sum(size * count) AS source_size"), F.expr(
        f"ceil(sum(count) / {block_docs}) AS n_blocks"
    )
    source_sizes = materialize(
        doc_counts.groupBy("source").agg(*totals, F.expr("max(count) AS most_copies"))
    )
    if (n_sources := source_sizes.count()) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources, not {n_sources}")
    sources = materialize(_with_targets(source_sizes, weights, share, max_epochs))
    n_words, has_skew = sources.selectExpr(
        "sum(target)", f"count_if(most_copies > {task_copies}) > 0"
    ).first()
    copies = _replicate_rows(
        join_on(doc_counts, F.broadcast(sources), ["source"], "inner"),
        task_copies,
        has_skew,
    )
    members = copies.selectExpr(
        "*", f"pmod(xxhash64({seed}, key, copy), n_blocks) AS block"
    )
    blocks = materialize(_sample_blocks(members, seed))
    quotas = blocks.groupBy("source_no").agg(F.count("*").alias("quota"))
    shards = assign_draws_to_shards(
        quotas, max(1, math.ceil(round(n_words or 0) / shard_words)), seed
    )
    candidates = members.filter("size > 0").join(
        blocks.join(shards, ["source_no", "draw"]), ["source_no", "block"]
    )
    shuffle_order = [
        F.xxhash64(F.lit(seed), "epoch", "key", "copy"),
        "key",
        "copy",
        "epoch",
    ]
    word_budget = F.col("room") - _exclusive_running_sum(
        "size", ["source_no", "block", "epoch"], shuffle_order
    )
    sampled = candidates.withColumn("n_words", F.least("size", word_budget)).filter(
        "n_words > 0"
    )
    position = (
        F.row_number().over(Window.partitionBy("shard").orderBy(*shuffle_order)) - 1
    )
    draws = sampled.select(
        "key", "copy", "size", "n_words", "shard", position.alias("position")
    )
    return MixPlan(docs, members, draws, has_skew)
