"""Remove repeated byte strings by distributed prefix doubling (Karp, Miller and Rosenberg, 1972; Manber and Myers).

The *rank* of a position at depth h is the earliest position that starts the same h bytes. Two positions match on
h + k bytes, k <= h, if and only if their rank pairs (rank at p, rank at p + k) are equal. Each iteration sorts the
pairs, reranks each group of equal pairs and doubles the depth, until it reaches the threshold or no duplicates remain.

Within a repeat, consecutive positions have consecutive ranks. Ranks and pairs are therefore run-length encoded as
``(position, length, rank)`` rows, and positions that equal their own rank are omitted.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    to_binary_array,
    split_ranges,
    first_occurrence_indices,
    hash_ngrams,
    isin_sorted,
    chunk_by_size,
    concat_ranges,
    find_run_boundaries,
    text_bytes,
)
from tilewright.llm.frames import materialize
from tilewright.llm.parcels import (
    shuffle_packed_records,
    find_heavy_keys,
    in_skew_sample,
    compute_bucket_count,
    pack_by_bucket,
)
from tilewright.llm.repeats import (
    BLOCK_BITS,
    Alphabet,
    RepeatCandidates,
    iter_blocks,
    find_candidates,
    winnow,
)

MIN_BYTES = 100
SEED_BYTES = 25
TASK_POSITIONS = 2**19
# Runs of pairs are split by first rank into cells of 2**_CELL_BITS ranks, so that equal pairs share a small sort key.
_CELL_BITS = 12
_RANK_SCHEMA = "position bigint, length bigint, rank bigint"


def _keep_bytes(
    texts: pa.Array, staying: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    data, offsets = text_bytes(texts)
    keep_mask = staying(offsets)
    return to_binary_array(
        data[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


BYTE_ALPHABET = Alphabet(np.dtype(np.uint8), 1, text_bytes, _keep_bytes)


def _encode_rank_runs(positions: np.ndarray, ranks: np.ndarray) -> pa.Table:
    positions, ranks = positions[ranks != positions], ranks[ranks != positions]
    bounds = find_run_boundaries(
        positions - np.arange(len(positions)), positions - ranks
    )
    return pa.table(
        {
            "position": positions[bounds[:-1]],
            "length": np.diff(bounds),
            "rank": ranks[bounds[:-1]],
        }
    )


def _build_segment_dtype(seed: int) -> np.dtype:
    """Return the dtype of a segment: consecutive seeds with the same anchor, shuffled to their bucket as one record.

    A duplicate of an earlier segment in the same block stores no text, only the distance back to it in ``twin``.
    """
    return np.dtype(
        [
            ("position", "<i8"),
            ("n_seeds", "<i2"),
            ("twin", "<i4"),
            ("text", "u1", (seed + seed // 2,)),
        ]
    )


def _find_seed_runs(symbols: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    return winnow(symbols, offsets, seed, seed - seed // 2)[:3]


def _sample_anchors(
    batches: Iterator[pa.RecordBatch], seed: int, task_positions: int
) -> Iterator[pa.RecordBatch]:
    for base, symbols, offsets in iter_blocks(batches, BYTE_ALPHABET.dtype):
        anchors, starts, n_seeds = _find_seed_runs(symbols, offsets, seed)
        sampled = in_skew_sample(base + concat_ranges(starts, n_seeds), task_positions)
        yield pa.record_batch({"key": np.repeat(anchors, n_seeds)[sampled]})


def _pack_seeds(
    batches: Iterator[pa.RecordBatch], seed: int, heavy: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    segment_dtype = _build_segment_dtype(seed)
    width = segment_dtype["text"].itemsize
    for base, symbols, offsets in iter_blocks(batches, BYTE_ALPHABET.dtype):
        anchors, starts, n_seeds = _find_seed_runs(symbols, offsets, seed)
        # To avoid skew, bucket each seed of a heavy anchor individually, by a hash of all its bytes.
        is_heavy = isin_sorted(anchors.view(np.uint64), heavy.value)
        runs, starts, n_seeds = split_ranges(
            starts, n_seeds, np.where(is_heavy, 1, width - seed + 1)
        )
        keys = anchors[runs]
        if is_heavy.any():
            keys = np.where(
                is_heavy[runs], hash_ngrams(symbols, seed).view(np.int64)[starts], keys
            )
        texts = sliding_window_view(np.pad(symbols, (0, width)), width)[starts]
        texts *= np.arange(width) < (n_seeds + seed - 1)[:, None]
        first_indices = first_occurrence_indices(texts)
        duplicate_lags = np.where(
            n_seeds[first_indices] == n_seeds, starts - starts[first_indices], 0
        )
        segments = np.rec.fromarrays(
            [
                base + starts,
                n_seeds,
                duplicate_lags,
                texts * (duplicate_lags == 0)[:, None],
            ],
            segment_dtype,
        )
        yield from pack_by_bucket(
            np.asarray(segments),
            np.where(duplicate_lags == 0, keys, base + starts),
            buckets,
        )


def _rank_seeds(pieces: np.ndarray, seed: int) -> pa.Table:
    pieces = pieces.take(np.argsort(pieces["position"]))
    n_seeds = pieces["n_seeds"].astype(np.int64)
    positions = concat_ranges(pieces["position"], n_seeds)
    segment_indices = np.repeat(np.arange(len(pieces)), n_seeds)
    ranks = positions - pieces["twin"][segment_indices]
    literal_indices = np.flatnonzero(ranks == positions)
    seed_offsets = positions - pieces["position"][segment_indices]
    seeds = sliding_window_view(pieces["text"], seed, axis=1)[
        segment_indices[literal_indices], seed_offsets[literal_indices]
    ]
    ranks[literal_indices] = positions[literal_indices[first_occurrence_indices(seeds)]]
    return _encode_rank_runs(positions, ranks)


def _compute_seed_ranks(
    candidates: RepeatCandidates, seed: int, task_positions: int
) -> DataFrame:
    """Compute the initial ranks at depth ``seed`` by direct byte comparison."""
    blocks = candidates.blocks.select("block", "symbols", "offsets")
    sample_fn = partial(_sample_anchors, seed=seed, task_positions=task_positions)
    heavy = find_heavy_keys(blocks.mapInArrow(sample_fn, "key bigint"))
    buckets = compute_bucket_count(
        blocks.sparkSession, candidates.n_symbols, task_positions
    )
    pack_fn = partial(_pack_seeds, seed=seed, heavy=heavy, buckets=buckets)
    return shuffle_packed_records(
        blocks,
        pack_fn,
        _build_segment_dtype(seed),
        partial(_rank_seeds, seed=seed),
        _RANK_SCHEMA,
    )


def _build_rank_pairs(runs: pa.Table, offset: int) -> pa.Table:
    """Build one block's run-length encoded rank pairs, keeping those where either rank is an earlier position."""
    starts, lengths, first_ranks = (
        runs[name].to_numpy() for name in ("position", "length", "rank")
    )
    base = starts[0] >> BLOCK_BITS << BLOCK_BITS
    # Distance from each position in the block back to its rank.
    lags = np.zeros((starts + lengths).max() - base + offset, np.int64)
    indices = concat_ranges(starts - base, lengths)
    lags[indices] = np.repeat(starts - first_ranks, lengths)
    # A rank within the block may point to a block-local representative, which holds the global rank.
    local_refs = indices[lags[indices] <= indices]
    lags[local_refs] += lags[local_refs - lags[local_refs]]
    indices = np.flatnonzero(lags[:-offset] | lags[offset:])
    ranks = base + indices - lags[indices]
    next_ranks = base + indices + offset - lags[indices + offset]
    bounds = find_run_boundaries(
        indices - np.arange(len(indices)),
        lags[indices],
        lags[indices + offset],
        ranks >> _CELL_BITS,
    )
    run_starts = bounds[:-1]
    starts = base + indices[run_starts]
    pairs = np.column_stack(
        [np.diff(bounds), ranks[run_starts], next_ranks[run_starts]]
    )
    # Only the first of identical runs is compared across blocks, so even a frequent passage costs one row per block.
    first_starts = starts[first_occurrence_indices(pairs)]
    pairs[first_starts != starts, 1:] = first_starts[first_starts != starts, None] + [
        0,
        offset,
    ]
    return pa.table(
        [starts, *pairs.T.copy()], ["position", "length", "rank", "next_rank"]
    )


def _rerank(batches: Iterator[pa.RecordBatch], offset: int) -> Iterator[pa.RecordBatch]:
    """Rank each pair by the position of its first occurrence. Runs must be sorted by cell, earliest first."""
    # First position, rank and gap of each distinct pair seen so far in the current cell.
    seen_pairs = np.empty((0, 3), np.int64)
    for batch in batches:
        # If the gap between the ranks equals the offset, the rank is already the longer string's first occurrence.
        is_resolved = batch["gap"].to_numpy() == offset
        yield batch.filter(is_resolved).select(["position", "length", "rank"])
        runs = batch.filter(~is_resolved).select(["position", "length", "rank", "gap"])
        for rows in chunk_by_size(runs["length"].to_numpy(), TASK_POSITIONS):
            starts, lengths, ranks, gaps = (
                column.to_numpy() for column in runs[rows].columns
            )
            chunk_pairs = np.column_stack(
                [
                    concat_ranges(starts, lengths),
                    concat_ranges(ranks, lengths),
                    np.repeat(gaps, lengths),
                ]
            )
            pairs = np.concatenate([seen_pairs, chunk_pairs])
            first_indices = first_occurrence_indices(pairs[:, 1:])
            yield from _encode_rank_runs(
                chunk_pairs[:, 0], pairs[first_indices[len(seen_pairs) :], 0]
            ).to_batches()
            in_current_cell = (pairs[:, 2] == gaps[-1]) & (
                pairs[:, 1] >> _CELL_BITS == ranks[-1] >> _CELL_BITS
            )
            seen_pairs = pairs[
                in_current_cell & (first_indices == np.arange(len(first_indices)))
            ]


def _run_doubling_step(ranks: DataFrame, offset: int) -> DataFrame:
    """Run one prefix-doubling step, increasing the depth of the ranks by ``offset`` bytes."""
    by_block = ranks.withColumn("block", F.shiftright("position", BLOCK_BITS)).groupBy(
        "block"
    )
    pairs = by_block.applyInArrow(
        lambda runs: _build_rank_pairs(runs, offset),
        f"{_RANK_SCHEMA}, next_rank bigint",
    )
    keyed_pairs = pairs.selectExpr(
        "position",
        "length",
        "rank",
        "next_rank - rank AS gap",
        f"rank >> {_CELL_BITS} AS cell",
    )
    sorted_pairs = keyed_pairs.repartition("cell", "gap").sortWithinPartitions(
        "cell", "gap", F.expr("position - rank")
    )
    return sorted_pairs.mapInArrow(partial(_rerank, offset=offset), _RANK_SCHEMA)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    seed_bytes: int = SEED_BYTES,
    task_positions: int = TASK_POSITIONS,
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in the same document.
    Matches never cross document boundaries. Each output row contains ``doc_id``, its ``length`` in bytes, the maximal
    ``removed`` spans ``(start, stop)``, and the ``kept`` bytes, which are binary because a span may split a character.
    ``seed_bytes`` is the initial depth for prefix doubling; like ``task_positions``, it only affects performance.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result. Null
    ids sort last, and different texts with the same id are ordered by their hash. Other columns are ignored, and an
    empty input returns no rows.
    """
    if min(min_bytes, seed_bytes) < 2:
        raise ValueError("repeats and seeds are at least 2 bytes long")
    candidates = find_candidates(docs, BYTE_ALPHABET, min_bytes)
    depth = min(seed_bytes, min_bytes)
    ranks = materialize(_compute_seed_ranks(candidates, depth, task_positions))
    while depth < min_bytes and not ranks.isEmpty():
        offset = min(depth, min_bytes - depth)
        ranks = materialize(_run_doubling_step(ranks, offset))
        depth = depth + offset
    return candidates.remove(
        ranks.selectExpr("position", f"length + {min_bytes - 1} AS length")
    )
