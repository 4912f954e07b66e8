"""Entry points that take ``(spark, data_dir)`` and run each operator on a full table with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.llm import (
    cap_filters,
    language_id,
    mixing,
    multi_index,
    prefix_doubling,
    secret_scan,
    sentence_pieces,
    simhash,
    suffix_trees,
)
from tilewright.sources.tables import read_table

# Weights are assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20

_N_REMOVED_EXPR = (
    "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
)


def load_tokenizer_model(model_dir: str | None = None) -> sentence_pieces.PieceModel:
    """Load the production tokenizer from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return sentence_pieces.PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for language identification; false for a null id."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    pieces = sentence_pieces.round_trip("text", load_tokenizer_model()).alias("pieces")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", pieces)
        .selectExpr(
            "doc_id",
            "bigint(size(pieces.ids)) AS n_tokens",
            "sha2(array_join(CAST(pieces.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(pieces.decoded, 256) AS decoded_sha256",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its ``shard:position`` locations."""
    usage = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()
    return usage.withColumn(
        "places",
        F.expr("array_join(transform(places, p -> p.shard || ':' || p.position), ',')"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction_col = language_id.fit_filters(docs.filter(~is_held_out())).predict(
        spark, "text"
    )
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction_col.alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the base rule matches."""
    docs = read_table(spark, data_dir, "documents")
    spans = secret_scan.find_secret_spans(
        F.col("text"), secret_scan.fit_to_corpus(docs)
    )
    format_spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    base_spans_sql = f"filter(found, s -> s.kind <> '{secret_scan.RANDOM_KIND}')"
    return docs.select("doc_id", spans.alias("found")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in secret_scan.BASE_RULES
        ),
        f"sha2({format_spans_sql(base_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the multi-index for the top 20 neighbours by inner product of every 20th id, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), N_NEIGHBOURS
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group's minimum id, and whether it is kept."""
    return cap_filters.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count, removed span count, and a digest of the remaining bytes."""
    return prefix_doubling.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "length AS n_bytes",
        _N_REMOVED_EXPR,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the remaining words."""
    return suffix_trees.remove_repeated_words(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "length AS n_words", _N_REMOVED_EXPR, "sha2(kept, 256) AS kept_sha256"
    )
