"""Small test corpora. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no break Éé \x00 \x1c 😀 İ ß",
    "1234 !?",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row root node size count copy block shard position part side number draw language found pieces digest content "
    "start stop starts length kept rank cell score scope vector fingerprint component_id target taken _salt"
).split()

_SYLLABLES = {
    "aa": "ta ka ma la na ri lo mi ku".split(),
    "bb": "sch ung ver ich ei ß ü ber keit".split(),
    "cc": "при вет до ма ско го ст ор".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.map": F.create_map(F.lit(1), F.lit(2))})


def create_documents_df(
    spark: SparkSession, records: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra conflicting columns. Records may omit trailing fields."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, records).repartition(n_partitions)
    )


def create_embeddings_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, records).repartition(3)
    )


def make_invalid_vectors(dimension: int) -> list[list[float | None] | None]:
    padding = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]


def generate_repetitive_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate a corpus with duplicates, near duplicates, shared passages of varying length and edge-case rows.

    One hot passage appears in about a third of the texts.
    """
    rng = random.Random(seed)
    hot_passage, texts = generate_text(rng, 45), []
    for _ in range(150):
        words = generate_text(
            rng, rng.randint(1, 120), rng.choice(list(_SYLLABLES))
        ).split()
        if texts and rng.random() < 0.5:
            source_words = rng.choice(texts).split()
            start = rng.randrange(len(source_words))
            words[len(words) // 2 : len(words) // 2] = source_words[
                start : start + rng.choice([14, 18, 19, 20, 21, 29, 70])
            ]
        if rng.random() < 0.35:
            words.insert(rng.randint(0, len(words)), hot_passage)
        texts.append(" ".join(words))
    texts += rng.choices(texts, k=15) + [
        text.replace("ka ", "KA\n", 2) for text in rng.choices(texts, k=15)
    ]
    long_text = generate_text(rng, 40_000)
    boundary_words = generate_text(rng, 30).split()
    texts += [
        f"{long_text} {long_text[5000:230_000]}",
        "a" * 70_000,
        "ab " * 700,
        "\x00" * 250,
        " ".join(boundary_words),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = rng.sample(range(-500, 2**40, 2**30), len(texts))
    # Adjacent documents that duplicate another text only when concatenated.
    adjacent_docs = [
        (2**41, " ".join(boundary_words[:15]) + " "),
        (2**41 + 1, " ".join(boundary_words[15:])),
    ]
    return [
        *zip(ids, texts),
        *adjacent_docs,
        (ids[3], texts[3]),
        (None, f"{texts[7]} more"),
    ]
