"""Test each stage of the corpus pipeline. The texts and the credential are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import values
from tests.llm.corpora import create_documents_df, generate_text
from tests.tables import read_table_rows
from tilewright.llm.frames import materialize


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    clean = [
        (i, generate_text(rng, 300, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean += [
        (None, generate_text(rng, 300), None, None),
        (40, generate_text(rng, 30_000), "aa", "s0"),
    ]
    rejected = [
        (100, None, "aa", "s0"),
        (101, "", "aa", "s0"),
        (102, "12 34", "aa", "s0"),
        (103, generate_text(rng, 80, "cc")),
    ]
    duplicates = [
        clean[0],
        (110, clean[1][1], "bb", "s2"),
        (111, clean[2][1].upper(), "aa", "s1"),
    ]
    secret_record = (
        120,
        f"{generate_text(rng, 200)} password = hunter22 {generate_text(rng, 20)}",
        "aa",
        "s1",
    )
    docs = create_documents_df(spark, [*clean, *rejected, *duplicates, secret_record])
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert ids["language_id"] == Counter(
        record[0] for record in [*clean, *duplicates, secret_record]
    )
    assert ids["simhash_near_dedup"] == Counter(
        record[0] for record in [*clean, secret_record]
    )
    expected_texts = {
        record[0]: record[1].replace("hunter22", "<SECRET>")
        for record in [*clean, secret_record]
    }
    assert {row.doc_id: row.text for row in results["secret_scan"]} == expected_texts
    assert all(row.n_chars == len(row.text) for row in results["secret_scan"])
    assert (
        all(row.text == expected_texts[row.doc_id] for row in results["source_mix"])
        and max(ids["source_mix"].values()) == 3
    )
    assert ids["sentencepiece"] == ids["source_mix"]
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in results["sentencepiece"]
    )


def test_each_stage_handles_empty_input(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), "unused").collect() == []


def test_tokenises_stored_documents(spark, small_dir):
    sources = values(
        corpus_pipeline.run(spark, small_dir).filter("round_trips"), "source"
    )
    assert set(sources) == {
        row["source"] for row in read_table_rows(small_dir, "documents")
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_stage(name: str, n_tokens_expr: str) -> tuple:
        return name, lambda _, docs, __: started_stages.append(name) or docs.selectExpr(
            "doc_id", f"{n_tokens_expr} AS n_tokens"
        )

    started_stages = []
    data_dir = str(tmp_path)
    checkpoint_dir = str(tmp_path / "mix")
    spark.range(3).toDF("doc_id").write.parquet(f"{data_dir}/documents.parquet")
    # Stale checkpoint: complete, but not derived from the previous stage's output.
    spark.range(1).selectExpr("id AS doc_id", "-1L AS n_tokens").write.parquet(
        f"{checkpoint_dir}/3_c.parquet"
    )
    first_stage = make_stage("a", "doc_id + 1")
    last_stage = make_stage("c", "n_tokens * 10")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("b", "bigint(raise_error('stopped'))"), last_stage],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, checkpoint_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("b", "n_tokens + 1"), last_stage],
    )
    for _ in range(2):
        assert values(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, checkpoint_dir),
            "n_tokens",
        ) == {20: 1, 30: 1, 40: 1}
    assert started_stages == ["a", "b", "b", "c"]
