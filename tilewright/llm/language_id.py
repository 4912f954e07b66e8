"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, one bit
per language in each slot, so a single lookup returns a bitmask of all languages that contain an n-gram.
A text is assigned the language that matches the most of its n-grams, after correcting for expected false positives.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    positional_popcount,
    map_text_chunks,
    hash_ngrams,
    lengths_to_offsets,
    text_bytes,
    chunk_texts,
)
from tilewright.llm.sampling import hash_sample

UNDETERMINED = "und"
GRAM_LENGTHS = (1, 3, 5)
MAX_LANGUAGES = 512
_SPACE = ord(" ")
_PROBE_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_NGRAMS_PER_CHUNK = 2**16
# Labelled texts may quote other languages, so an n-gram is added to a language's filter only if its frequency there
# is at least this fraction of its highest frequency in any language.
_MIN_RELATIVE_RATE = 0.1


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _normalize_code_points(
    texts: pa.Array, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets, with one space per run of non-letters and at each text's ends."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    code_points = np.frombuffer(
        text_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    letter_mask = is_letter[code_points]
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(letter_mask, code_points, _SPACE)[
        keep_mask
    ], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)


def _iter_ngram_hashes(
    texts: pa.Array, lengths: Sequence[int], is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and text indices of all n-grams containing a letter, in chunks that fit the CPU cache."""
    code_points, offsets = _normalize_code_points(texts, is_letter)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    for start in range(0, len(code_points), _NGRAMS_PER_CHUNK):
        for length in lengths:
            chunk = slice(start, start + _NGRAMS_PER_CHUNK + length - 1)
            hashes = hash_ngrams(code_points[chunk], length)
            ids = text_ids[chunk]
            is_valid = (
                ids[: len(hashes)] == ids[length - 1 :]
                if length > 1
                else code_points[chunk] != _SPACE
            )
            if is_valid.any():
                yield hashes[is_valid], ids[: len(hashes)][is_valid]


def _hashes_to_slots(hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    shift = np.uint64(64 - slot_bits)
    return [
        (hashes * np.uint64(multiplier) >> shift).view(np.int64)
        for multiplier in _PROBE_MULTIPLIERS
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``masks[i // 8, slot]`` has bit ``i % 8`` set if the filter for ``languages[i]`` has that slot set.
    """

    languages: tuple[str, ...]
    gram_lengths: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def _classify(self, texts: pa.Array, is_letter: np.ndarray) -> pa.Array:
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for hashes, text_ids in _iter_ngram_hashes(texts, self.gram_lengths, is_letter):
            slots = _hashes_to_slots(hashes, self.masks.shape[1].bit_length() - 1)
            rows = slice(text_ids[0], text_ids[-1] + 1)
            text_ids = text_ids - text_ids[0]
            ngram_counts[rows] += np.diff(
                np.searchsorted(text_ids, np.arange(text_ids[-1] + 2))
            )
            for plane, masks in enumerate(self.masks):
                match_bits = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                hits[rows, plane] += positional_popcount(
                    match_bits, text_ids, text_ids[-1] + 1
                )
        language_hits = hits.reshape(len(texts), 8 * len(self.masks))[
            :, : len(self.languages)
        ]
        fp_rates = self.false_positive_rates
        hit_rates = (
            language_hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        # The last column represents UNDETERMINED. It is selected only if there are no n-grams or no languages.
        hit_rates = np.column_stack(
            [hit_rates, np.where(ngram_counts > 0, -np.inf, np.inf)]
        )
        best_idx = hit_rates.argmax(axis=1)
        scores = np.where(
            best_idx < len(self.languages), hit_rates.max(axis=1).clip(0, 1), 0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Predict a ``(lang, score)`` struct from the full text; the score is the fraction of its n-grams that match.

        Ties are broken by language name in code point order. Returns ``und`` with score 0 if the text is null or has
        no letters, or if no languages were fitted.
        """
        # The broadcast is at most MAX_LANGUAGES / 8 bytes per slot, regardless of corpus size.
        broadcast_masks = spark.sparkContext.broadcast(self.masks)
        without_masks = replace(self, masks=None)

        @F.arrow_udf("lang string, score double")
        def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classify = partial(
                replace(without_masks, masks=broadcast_masks.value)._classify,
                is_letter=_build_letter_table(),
            )
            return (map_text_chunks(classify, texts) for texts in batches)

        return language(F.make_valid_utf8(text))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_table()
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in chunk_texts(texts):
                hashes = [
                    hashes.view(np.int64)
                    for hashes, _ in _iter_ngram_hashes(texts[rows], lengths, is_letter)
                ]
                ngrams, counts = (
                    pa.chunked_array(hashes, pa.int64()).value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(ngrams), language),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _set_slots(
    batches: Iterator[pa.RecordBatch], slot_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(batch["language"].to_numpy(), 8)
        for slot in _hashes_to_slots(
            batch["gram"].to_numpy().view(np.uint64), slot_bits
        ):
            word, byte = np.divmod(plane << slot_bits | slot, 8)
            yield pa.record_batch({"word": word, "bits": 1 << 8 * byte + bit})


def _sample_training_texts(
    labelled: DataFrame, texts_per_language: int
) -> tuple[list[str], DataFrame]:
    """Sample the distinct texts with the smallest hashes in each language.

    Returns the sorted language list and ``(language, text)`` rows, where ``language`` is an index into that list.
    """
    sample = hash_sample(
        labelled.select("lang", "text").dropna(), texts_per_language, per=["lang"]
    )
    languages = sorted(
        lang
        for (lang,) in sample.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    return languages, repartitioned.select(
        language_idx.alias("language"), F.make_valid_utf8("text").alias("text")
    )


def fit_filters(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    gram_lengths: Sequence[int] = GRAM_LENGTHS,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit the filters on ``text`` and ``lang``, ignoring other columns and rows where either is null.

    At most ``texts_per_language`` full texts are used per language. They are sampled by text hash, so the result is
    unaffected by row order or duplicate rows.
    """
    languages, sample = _sample_training_texts(labelled, texts_per_language)
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, lengths=gram_lengths),
        "language bigint, gram bigint, n bigint",
    )
    counts = partial_counts.groupBy("gram", "language").agg(F.sum("n").alias("n"))
    # Safe to broadcast: one row per language.
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    rates = counts.join(totals, "language").withColumn("rate", F.expr("n / total"))
    ngrams = rates.withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
    ngrams = ngrams.filter(F.col("rate") >= _MIN_RELATIVE_RATE * F.col("top")).select(
        "language", "gram"
    )
    slots = ngrams.mapInArrow(
        partial(_set_slots, slot_bits=slot_bits), "word bigint, bits bigint"
    )
    # Safe to collect: at most one row per eight bytes of the filters.
    mask_words = slots.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    masks = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    masks.reshape(-1).view("<i8")[mask_words["word"].to_numpy()] = mask_words[
        "bits"
    ].to_numpy()
    fill_ratios = np.array(
        [(masks[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))]
    )
    return LanguageFilters(
        tuple(languages),
        tuple(gram_lengths),
        masks,
        fill_ratios ** len(_PROBE_MULTIPLIERS),
    )


def filter_identified_documents(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose ``text`` is identified as a fitted language with at least ``min_score``."""
    prediction = filters.predict(docs.sparkSession, "text")
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
