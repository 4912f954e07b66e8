"""Test secret scanning against a Python regex reference. All credentials are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.tables import read_table_rows, create_df
from tilewright.llm import queries
from tilewright.llm.secret_scan import (
    fit_randomness_model,
    fit_to_corpus,
    redact_secrets,
    find_secret_spans,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
WORDS = (
    "get set user name value request handler factory service manager config index buffer stream reader writer default "
    "connection timeout maximum number of the with from into account balance update delete create table column window"
).split()


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return fit_to_corpus(
        create_documents_df(
            spark, [(i, " ".join(rng.choices(WORDS, k=200))) for i in range(30)]
        )
    )


def collect_secret_spans(spark, model, texts) -> list[list]:
    spans_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", find_secret_spans(F.col("text"), model).alias("spans")
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_regex_spans_match_reference_on_edge_case_and_long_texts(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "paſſwd",
        "PassWord",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "0123456789AB", "abcdef012345", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefgh",
        "a" * 24,
        "é secret=abcdef " * 5000,
        "f" * 300_000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    for text, spans in zip(texts, collect_secret_spans(spark, model, texts)):
        assert [
            tuple(span[:3]) for span in spans if span.kind != "random"
        ] == find_reference_spans(text)


def test_model_distinguishes_random_strings_from_identifiers_on_unseen_data(
    spark, model
):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    random_keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48)))
        for _ in range(300)
    ]
    naming_styles = [
        "_".join,
        "".join,
        lambda words: "".join(map(str.title, words)),
        lambda words: "_".join(words).upper(),
    ]
    identifiers = [
        rng.choice(naming_styles)(rng.choices(WORDS, k=6)) for _ in range(300)
    ]
    flagged = [
        bool(spans)
        for spans in collect_secret_spans(
            spark, model, [f"see {token}." for token in random_keys + identifiers]
        )
    ]
    assert mean(flagged[:300]) >= 0.98 and not any(flagged[300:])


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(
    spark, model
):
    cases = {
        f'é token = "{"3f" * 20}", then q8Zr2LxV0pT7mKc94YwHs1Nd': 'é token = "<SECRET>", then <SECRET>',
        f"AKIA{'X7' * 8} 😀 passwd:hunter22": "<SECRET> 😀 passwd:<SECRET>",
        "token: short": "token: short",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = create_documents_df(spark, [(None, text) for text in cases] * 2)
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert rows(redacted_df, "text", "found") == Counter(
        [(text, "found") for text in cases.values()] * 2
    )


def test_falls_back_to_regex_when_a_training_class_is_missing(spark):
    samples = [("a1", True), (None, False), ("b", None)]
    single_class_model = fit_randomness_model(
        create_df(spark, "sample string, is_random boolean", samples)
    )
    assert [
        len(spans)
        for spans in collect_secret_spans(
            spark, single_class_model, ["q8Zr2LxV0pT7mKc94YwHs1Nd", "secret=abcdef"]
        )
    ] == [0, 1]
    empty_df = create_documents_df(spark, [])
    assert redact_secrets(empty_df, fit_to_corpus(empty_df)).collect() == []


def test_stored_document_findings_match_reference_without_python_udfs_or_shuffle(
    spark, medium_dir, capsys
):
    result_df = queries.secret_findings(spark, medium_dir)
    expected = Counter()
    for row in read_table_rows(medium_dir, "documents"):
        spans = find_reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected[
            row["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            digest,
        ] += 1
    assert rows(result_df.drop("spans")) == expected
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
