"""Pipeline that turns raw documents into a tokenised training mix using the ``tilewright.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each operator for how it handles null, empty and duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.llm import language_id, mixing, secret_scan, sentence_pieces, simhash
from tilewright.llm.frames import stage_settings, materialize
from tilewright.llm.queries import SOURCE_WEIGHTS, is_held_out, load_tokenizer_model
from tilewright.session import build_session
from tilewright.sources import filesystem
from tilewright.sources.tables import read_table, table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped. A null label does not exclude a row, unless all labels are null.
    """
    return language_id.filter_identified_documents(
        docs, language_id.fit_filters(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.fit_to_corpus(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet each source's target share. Texts without words are dropped."""
    return mixing.plan_mix(docs, SOURCE_WEIGHTS).rows()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and whether they decode to the original text. Null text is treated as empty."""
    pieces = sentence_pieces.round_trip("text", load_tokenizer_model()).alias("pieces")
    return docs.select("doc_id", "lang", "source", "text", pieces).selectExpr(
        "doc_id",
        "lang",
        "source",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_tokens",
        "pieces.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``folder``. A rerun resumes after the last completed stage.

    A checkpoint directory is therefore valid for only one version of the input. Existing output from the first
    incomplete stage onward is archived, so a checkpoint is never reused after its upstream table is recomputed.
    """
    paths = [
        table_path(folder, f"{number}_{name}")
        for number, (name, _) in enumerate(STAGES, 1)
    ]
    n_completed = [
        *(filesystem.exists(spark, f"{path}/_SUCCESS") for path in paths),
        False,
    ].index(False)
    for path in paths[n_completed:]:
        filesystem.archive_existing_output(spark, path)
    docs = (
        spark.read.parquet(paths[n_completed - 1])
        if n_completed
        else read_table(spark, sf_dir, "documents")
    )
    for (_, stage), path in zip(STAGES[n_completed:], paths[n_completed:]):
        result = stage(spark, docs, sf_dir)
        with stage_settings(spark):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents of a data folder into a tokenised training mix, or finish a run that was stopped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the tables of the stages"
    )
    args = parser.parse_args(argv)
    n_rows, n_tokens = (
        run_with_checkpoints(build_session(), args.data, args.out)
        .selectExpr("count(*)", "sum(n_tokens)")
        .first()
    )
    print(f"{n_rows} rows, {n_tokens or 0} tokens")


if __name__ == "__main__":
    main()
