"""Test byte- and word-level substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    generate_repetitive_corpus,
    words_of,
)
from tests.sessions import settings
from tests.tables import read_table_rows
from tilewright.llm import queries
from tilewright.llm.arrays import concat_ranges, text_bytes
from tilewright.llm.prefix_doubling import remove_repeated_bytes
from tilewright.llm.repeats import winnow
from tilewright.llm.suffix_trees import remove_repeated_words

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def bytes_of(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeats_brute_force(
    records: list[tuple],
    tokenise: Callable[[str], Sequence],
    join: Callable,
    window: int,
) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda record: (record[0] is None, record[0])
    ):
        symbols = tokenise(text)
        symbols = tuple(symbols) if isinstance(symbols, list) else symbols
        removed_mask = np.zeros(len(symbols), bool)
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(symbols[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(symbols)), removed_mask.__getitem__
            )
            if is_removed
        ]
        deduplicated = join(
            symbol
            for symbol, is_removed in zip(symbols, removed_mask)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(symbols),
            tuple((run[0], run[-1] + 1) for run in runs),
            deduplicated,
        )
    return Counter(results[record] for record in records)


def test_every_window_has_anchor_determined_by_its_content():
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=n)) for n in (0, 11, 12, 70_000, 3, 500)]
    data, offsets = text_bytes(pa.array(texts))
    hashes, starts, n_windows, _ = winnow(data, offsets, 12, 7)
    window_starts = concat_ranges(starts, n_windows).tolist()
    assert window_starts == [
        offset + i
        for offset, text in zip(offsets, texts)
        for i in range(len(text) - 11)
    ]
    window_anchors = {
        (data[offset : offset + 12].tobytes(), anchor)
        for offset, anchor in zip(window_starts, np.repeat(hashes, n_windows))
    }
    assert len(window_anchors) == len(dict(window_anchors))


def test_removes_repeated_bytes_with_hot_passage_and_edge_cases(spark, as_at_scale):
    records = generate_repetitive_corpus()
    result_df = remove_repeated_bytes(
        create_documents_df(spark, records), task_positions=2**14
    )
    assert rows(result_df) == remove_repeats_brute_force(records, bytes_of, bytes, 100)


def test_multi_round_prefix_doubling_on_binary_alphabet_with_cells_split_across_batches(
    spark, as_at_scale
):
    rng = random.Random(1)
    records = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    with settings(spark, SMALL_BATCH_CONF):
        actual = rows(
            remove_repeated_bytes(
                create_documents_df(spark, records),
                min_bytes=13,
                seed_bytes=2,
                task_positions=256,
            )
        )
    assert actual == remove_repeats_brute_force(records, bytes_of, bytes, 13)


def test_removes_repeated_words_with_hot_passage_and_edge_cases(spark, as_at_scale):
    records = generate_repetitive_corpus()
    result_df = remove_repeated_words(
        create_documents_df(spark, records), group_suffixes=256
    )
    assert rows(result_df) == remove_repeats_brute_force(
        records, words_of, " ".join, 20
    )


def test_variable_length_prefixes_and_multiple_waves_on_two_word_vocabulary(spark):
    rng = random.Random(2)
    records = [
        (doc_id, " ".join(rng.choices("aaab", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    with settings(spark, SMALL_BATCH_CONF):
        actual = rows(
            remove_repeated_words(
                create_documents_df(spark, records),
                12,
                group_suffixes=256,
                min_wave_bytes=120_000,
            )
        )
    assert actual == remove_repeats_brute_force(records, words_of, " ".join, 12)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_shared_passage_is_kept_once_across_documents_with_same_id(spark, remove):
    shared_passage = generate_text(random.Random(3), 40)
    actual = remove(
        create_documents_df(
            spark, [(1, f"x {shared_passage}"), (1, f"y {shared_passage}")]
        )
    ).collect()
    assert sorted(len(row.removed) for row in actual) == [0, 1]


def test_stored_document_digests_match_reference(spark, small_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert rows(queries.repeated_bytes(spark, small_dir)) == Counter(
        (
            doc_id,
            length,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, length, spans, deduplicated in remove_repeats_brute_force(
            records, bytes_of, bytes, 100
        )
    )
    assert rows(queries.repeated_words(spark, small_dir)) == Counter(
        (
            doc_id,
            length,
            sum(end - start for start, end in spans),
            hashlib.sha256(deduplicated.encode()).hexdigest(),
        )
        for doc_id, length, spans, deduplicated in remove_repeats_brute_force(
            records, words_of, " ".join, 20
        )
    )
