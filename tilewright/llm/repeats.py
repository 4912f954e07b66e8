"""Shared logic for the two substring deduplication operators: finding candidate regions and removing spans.

Sorting the suffixes of a whole corpus would shuffle it tens of times, and most of its text is unique. Two pruning
steps, neither of which can miss a repeat, filter out the unique text. First, exact duplicates are represented by their
first occurrence. Second, each window is assigned an anchor, its minimum-hash n-gram (winnowing; Schleimer, Wilkerson
and Aiken, 2003): equal windows have equal anchors, so a window whose anchor occurs once is unique. The calling operator
determines which of the remaining windows actually repeat.

A text is a sequence of symbols, either bytes or words. Candidate regions are zero-terminated and packed into blocks in
corpus order. A *position* is ``block << BLOCK_BITS | offset``, so positions sort in corpus order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    to_binary_array,
    split_ranges,
    first_occurrence_indices,
    hash_ngrams,
    list_lengths,
    merge_spans,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_boundaries,
    text_bytes,
    chunk_texts,
)
from tilewright.llm.frames import row_key, materialize
from tilewright.llm.parcels import (
    shuffle_packed_records,
    compute_bucket_count,
    pack_by_bucket,
)
from tilewright.operators.groups import with_group_summary

BLOCK_BITS = 20
MAX_WINDOW = 2**15
_BLOCKS_PER_PARTITION_BITS = 20
_BLOCK_BYTES = 2**19
_REGION_WINDOWS = 2**15
_STRETCH_BITS = 16
_ANCHOR_CHUNK_BYTES = 2**22
_ANCHORS_PER_BUCKET = 2**19
_ANCHOR_DTYPE = np.dtype(
    [
        ("hash", "<u4"),
        ("text", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("repeats", "?"),
    ]
)
_WHOLE_TEXT_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class Alphabet:
    """Defines how texts are tokenized into symbols.

    ``spell`` returns the concatenated symbols of all texts and the texts' offsets. ``keep`` takes texts and a function
    that maps those offsets to a mask of symbols to retain, and returns the filtered texts.
    """

    dtype: np.dtype
    usual_bytes: int
    spell: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    keep: Callable[[pa.Array, Callable[[np.ndarray], np.ndarray]], pa.Array]


def is_window_start(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the symbols that start a full window within their own text."""
    is_start = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_start


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, window: int, ngram_length: int
) -> np.ndarray:
    """Find runs of consecutive windows that share an anchor hash.

    Returns an array with one column per run and four rows: the anchor hash, the first window's index, the window
    count, and whether the anchor's position changes within the run.
    """
    is_start = is_window_start(offsets, window)
    runs = [np.empty((4, 0), np.int64)]
    index_bits = np.uint64(_STRETCH_BITS)
    stride = 2**_STRETCH_BITS - window
    for start in range(0, len(symbols) - window + 1, stride):
        minima = (
            hash_ngrams(symbols[start : start + stride + window - 1], ngram_length)
            >> index_bits
            << index_bits
        )
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        while step := min(covered, window - ngram_length + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        hashes = (minima >> index_bits).view(np.int64)
        is_valid = is_start[start : start + len(minima)]
        bounds = find_run_boundaries(hashes, is_valid)
        first, last = bounds[:-1], bounds[1:] - 1
        chunk_runs = np.stack(
            [
                hashes[first],
                start + first,
                last - first + 1,
                minima[first] != minima[last],
            ]
        )
        runs.append(chunk_runs[:, is_valid[first]])
    return np.concatenate(runs, axis=1)


def _get_ngram_length(window: int) -> int:
    return max(1, 3 * window // 5)


def _pack_anchors(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Deduplicate texts within the batch to avoid shuffling the same anchors twice.
        batch = batch.filter(
            first_occurrence_indices(batch["content"].to_numpy())
            == np.arange(len(batch))
        )
        for rows in chunk_texts(batch["text"], _ANCHOR_CHUNK_BYTES):
            symbols, offsets = alphabet.spell(batch["text"][rows])
            hashes, starts, n_windows, anchor_moved = winnow(
                symbols, offsets, window, _get_ngram_length(window)
            )
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            first_idx = first_occurrence_indices(hashes)
            text_ids = batch["content"][rows].to_numpy()[row_idx]
            is_first = first_idx == np.arange(len(first_idx))
            is_repeated = anchor_moved | (
                np.bincount(first_idx, minlength=len(first_idx))[first_idx] > 1
            )
            anchors = np.rec.fromarrays(
                [
                    hashes >> 16,
                    text_ids,
                    starts - offsets[row_idx],
                    n_windows,
                    is_repeated,
                ],
                _ANCHOR_DTYPE,
            )
            # Only an anchor's first occurrence in a chunk must reach its hash bucket; spread the rest to avoid skew.
            yield from pack_by_bucket(
                np.asarray(anchors),
                np.where(is_first, hashes, text_ids + starts),
                buckets,
            )


def _find_repeated_anchors(anchors: np.ndarray, window: int) -> pa.Table:
    anchors = anchors[first_occurrence_indices(anchors) == np.arange(len(anchors))]
    first_idx = first_occurrence_indices(anchors["hash"])
    repeated = anchors[anchors["repeats"] | (np.bincount(first_idx)[first_idx] > 1)]
    stops = repeated["start"] + repeated["n_windows"] + (window - 1)
    return pa.table(
        {
            "content": repeated["text"].copy(),
            "start": repeated["start"].copy(),
            "stop": stops,
        }
    )


def _collect_spans_by_key(spans: DataFrame, key: str) -> DataFrame:
    """Collect each text's spans into ``starts`` and ``stops`` arrays, whose size is bounded by the text length."""
    return spans.groupBy(key).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )


def _merge_row_spans(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's ``starts`` and ``stops`` into maximal spans and return their row indices, starts and stops."""
    row_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["starts"]))
    # Leave a one-symbol gap between texts so that spans never merge across rows.
    padded_offsets = offsets + np.arange(len(offsets))
    lengths = np.diff(offsets)[row_idx]
    bounds = (
        padded_offsets[row_idx] + np.minimum(batch[name].flatten().to_numpy(), lengths)
        for name in ("starts", "stops")
    )
    starts, stops = merge_spans(*bounds)
    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    return row_idx, starts - padded_offsets[row_idx], stops - padded_offsets[row_idx]


def _extract_regions(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, window: int
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in (input_batch[rows] for rows in chunk_texts(input_batch["text"])):
            symbols, offsets = alphabet.spell(batch["text"])
            row_idx, starts, stops = _merge_row_spans(batch, offsets)
            span_idx, starts, n_windows = split_ranges(
                starts, np.maximum(stops - starts - window + 1, 0), _REGION_WINDOWS
            )
            row_idx = row_idx[span_idx]
            lengths = n_windows + window - 1
            region_bytes = symbols[
                concat_ranges(offsets[row_idx] + starts, lengths)
            ].view(np.uint8)
            regions = to_binary_array(
                region_bytes, lengths_to_offsets(lengths) * symbols.itemsize
            )
            yield pa.record_batch(
                {"key": batch["key"].take(row_idx), "start": starts, "symbols": regions}
            )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    block_counter = count()
    for input_batch in batches:
        for batch in (
            input_batch[rows]
            for rows in chunk_by_size(
                np.diff(text_bytes(input_batch["symbols"])[1]) + 1, _BLOCK_BYTES
            )
        ):
            data, byte_offsets = text_bytes(batch["symbols"])
            offsets = byte_offsets // dtype.itemsize
            symbols = np.insert(data.view(dtype), offsets[1:], 0)
            list_columns = {
                "offsets": offsets + np.arange(len(offsets)),
                "keys": batch["key"],
                "starts": batch["start"],
            }
            yield pa.record_batch(
                {
                    "block": [
                        batch["partition"][0].as_py() << _BLOCKS_PER_PARTITION_BITS
                        | next(block_counter)
                    ],
                    "n_symbols": [len(symbols)],
                    "symbols": [symbols.tobytes()],
                }
                | {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in list_columns.items()
                }
            )


def iter_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's start position, symbols and offsets.

    The offsets delimit every region and every zero terminator as a separate text.
    """
    for batch in batches:
        for block, symbols, offsets in zip(
            batch["block"].to_pylist(), batch["symbols"], batch["offsets"]
        ):
            bounds = offsets.values.to_numpy()
            yield block << BLOCK_BITS, np.frombuffer(
                symbols.as_py(), dtype
            ), np.union1d(bounds, bounds[1:] - 1)


def _map_spans_to_texts(spans: pa.Table, block: pa.Table) -> pa.Table:
    """Merge a block's spans and map them back to offsets in the source texts."""
    offsets, keys, region_starts = (
        block[name][0].values for name in ("offsets", "keys", "starts")
    )
    span_offsets = spans["position"].to_numpy() & (2**BLOCK_BITS - 1)
    starts, stops = merge_spans(span_offsets, span_offsets + spans["length"].to_numpy())
    region_idx = np.searchsorted(offsets.to_numpy(), starts, "right") - 1
    shift = region_starts.to_numpy()[region_idx] - offsets.to_numpy()[region_idx]
    return pa.table(
        {"key": keys.take(region_idx), "start": starts + shift, "stop": stops + shift}
    )


def _remove_spans(
    batch: pa.RecordBatch, alphabet: Alphabet, window: int
) -> pa.RecordBatch:
    columns = {"doc_id": batch["doc_id"]}

    def build_keep_mask(offsets: np.ndarray) -> np.ndarray:
        merged_spans = np.stack(_merge_row_spans(batch, offsets))
        # A span shorter than the window can only come from a duplicate text that is itself too short; keep that text.
        row_idx, starts, stops = merged_spans[
            :, merged_spans[2] - merged_spans[1] >= window
        ]
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        columns["length"] = np.diff(offsets)
        columns["removed"] = pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(offsets))), spans
        )
        keep_mask = np.ones(offsets[-1], bool)
        keep_mask[concat_ranges(offsets[row_idx] + starts, stops - starts)] = False
        return keep_mask

    filtered_texts = alphabet.keep(batch["text"], build_keep_mask)
    return pa.record_batch(columns | {"kept": filtered_texts})


@dataclass(frozen=True)
class RepeatCandidates:
    """Candidate regions for substring deduplication.

    ``blocks`` contains every occurrence of every repeated window, except those in ``copies``, the exact duplicates of
    an earlier text.
    """

    texts: DataFrame
    copies: DataFrame
    blocks: DataFrame
    n_symbols: int
    corpus_bytes: int
    alphabet: Alphabet
    window: int

    def remove(self, spans: DataFrame) -> DataFrame:
        """Remove the ``(position, length)`` spans and the text of exact duplicates.

        Returns ``(doc_id, length, removed, kept)`` for each input row.
        """
        key_type, id_type = (
            self.texts.schema[name].dataType.simpleString()
            for name in ("key", "doc_id")
        )
        spans_by_block = spans.withColumn(
            "block", F.shiftright("position", BLOCK_BITS)
        ).groupBy("block")
        text_spans = spans_by_block.cogroup(
            self.blocks.drop("symbols").groupBy("block")
        ).applyInArrow(
            _map_spans_to_texts, f"key {key_type}, start bigint, stop bigint"
        )
        whole_text_spans = self.copies.selectExpr(
            "key", "0L AS start", f"{_WHOLE_TEXT_SENTINEL}L AS stop"
        )
        spans_to_remove = materialize(
            _collect_spans_by_key(text_spans.unionByName(whole_text_spans), "key")
        )
        remove_spans = partial(
            _remove_spans, alphabet=self.alphabet, window=self.window
        )
        return self.texts.join(spans_to_remove, "key", "left").mapInArrow(
            lambda batches: (
                remove_spans(batch[rows])
                for batch in batches
                for rows in chunk_texts(batch["text"])
            ),
            f"doc_id {id_type}, length bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary",
        )


def find_candidates(
    docs: DataFrame, alphabet: Alphabet, window: int
) -> RepeatCandidates:
    """Find the regions of ``docs`` that may contain a repeated window of symbols."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window holds between 1 and {MAX_WINDOW} symbols")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        row_key(F.col("doc_id"), text).alias("key"), "doc_id", text.alias("text")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    hashed_texts = texts.selectExpr(
        "key", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS n_bytes"
    )
    digests = materialize(hashed_texts.distinct())
    with_first_key = materialize(
        with_group_summary(
            digests, ["digest"], F.min("key").alias("first"), spread_by=["key"]
        )
    )
    corpus_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0

    n_anchors = (
        2
        * corpus_bytes
        // alphabet.usual_bytes
        // (window - _get_ngram_length(window) + 2)
    )
    buckets = compute_bucket_count(docs.sparkSession, n_anchors, _ANCHORS_PER_BUCKET)
    spans = shuffle_packed_records(
        texts.select("key.content", "text"),
        partial(_pack_anchors, alphabet=alphabet, window=window, buckets=buckets),
        _ANCHOR_DTYPE,
        partial(_find_repeated_anchors, window=window),
        "content bigint, start int, stop int",
    )
    canonical_keys = with_first_key.filter("key = first").select("key", "key.content")
    candidate_spans = materialize(
        _collect_spans_by_key(spans, "content")
        .join(canonical_keys, "content")
        .drop("content")
    )
    extract_regions = partial(_extract_regions, alphabet=alphabet, window=window)
    regions = texts.join(candidate_spans, "key").mapInArrow(
        extract_regions, f"key {key_type}, start bigint, symbols binary"
    )
    sorted_regions = materialize(regions.dropDuplicates(["key", "start"])).orderBy(
        "key", "start"
    )
    blocks = materialize(
        sorted_regions.withColumn("partition", F.spark_partition_id()).mapInArrow(
            partial(_pack_blocks, dtype=alphabet.dtype),
            "block bigint, n_symbols bigint, symbols binary, "
            f"offsets array<bigint>, keys array<{key_type}>, starts array<bigint>",
        )
    )
    n_symbols = blocks.agg(F.sum("n_symbols")).first()[0] or 0
    return RepeatCandidates(
        texts,
        with_first_key.filter("key <> first"),
        blocks,
        n_symbols,
        corpus_bytes,
        alphabet,
        window,
    )
