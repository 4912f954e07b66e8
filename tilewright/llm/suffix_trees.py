"""Deduplicate word sequences using a prefix-partitioned suffix tree (Mansour et al., 2011).

Each suffix is assigned to the subtree of its shortest prefix that is rare enough to fit in memory: a single word if
that word is rare, or several if the suffix starts with a frequent phrase. Subtrees are hash-partitioned into groups,
and a task builds one group at a time from the sorted suffixes and their longest common prefixes (LCP). An internal node
at least one window deep is a repeat, which is maximal for the leaves whose preceding word differs from that of the
node's earliest leaf.

Words are compared by their 64-bit hashes. The tree is truncated at a fixed depth so that each suffix is a fixed-size
record; longer repeats are emitted as chains of overlapping spans.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tilewright.llm.arrays import (
    first_occurrence_indices,
    isin_sorted,
    lengths_to_offsets,
    rows_to_binary,
    mix64,
    split_words,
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
    Alphabet,
    RepeatCandidates,
    iter_blocks,
    find_candidates,
    is_window_start,
)
from tilewright.operators.groups import union_all

WINDOW_WORDS = 20
GROUP_SUFFIXES = 2**16
_DEPTH_BEYOND_WINDOW = 8
# Groups are built in waves. Each wave shuffles at most the larger of this and the corpus size, even uncompressed.
_MIN_WAVE_BYTES = 2**28


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Zero is reserved as the sentinel for a missing word.
    return np.maximum(hashes, 1)[encoded.indices.to_numpy()], offsets


def _filter_words(
    texts: pa.Array, staying: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    words, offsets = split_words(texts)
    keep_mask = staying(offsets)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets],
        words.cast(pa.binary()).filter(keep_mask),
    )
    return pc.binary_join(kept_words, b" ")


WORDS = Alphabet(np.dtype(np.uint64), 5, _encode_words, _filter_words)


@dataclass(frozen=True)
class _PartitionedSuffixTree:
    """Executor-side operations on a prefix-partitioned suffix tree."""

    window: int
    depth: int
    group_suffixes: int

    def leaf_type(self) -> np.dtype:
        """Return the structured dtype of a leaf record.

        ``words`` starts with the word preceding the suffix. ``twin`` flags a duplicate of an earlier leaf, which does
        not need its ``words`` populated.
        """
        return np.dtype(
            [
                ("position", "<i8"),
                ("length", "<i4"),
                ("twin", "<i4"),
                ("words", "<u8", (1 + self.depth,)),
            ]
        )

    def _suffixes(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.flatnonzero(is_window_start(offsets, self.window) & (symbols != 0))

    def sample_prefixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sample suffixes and yield the hashes of their prefixes of every length up to the window size."""
        for base, symbols, offsets in iter_blocks(batches, WORDS.dtype):
            starts = self._suffixes(symbols, offsets)
            starts = starts[in_skew_sample(base + starts, self.group_suffixes)]
            prefixes = [np.zeros(len(starts), np.uint64)]
            for length in range(self.window):
                prefixes.append(mix64(prefixes[-1] ^ symbols[starts + length]))
            yield pa.record_batch({"key": np.concatenate(prefixes[1:]).view(np.int64)})

    def _subtrees(
        self, symbols: np.ndarray, starts: np.ndarray, heavy: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-heavy prefix hash and the indices of suffixes whose full window is heavy."""
        prefixes = np.zeros(len(starts), np.uint64)
        heavy_indices = np.arange(len(starts))
        for length in range(self.window):
            prefixes[heavy_indices] = mix64(
                prefixes[heavy_indices] ^ symbols[starts[heavy_indices] + length]
            )
            heavy_indices = heavy_indices[isin_sorted(prefixes[heavy_indices], heavy)]
        return prefixes, heavy_indices

    def send_leaves(
        self,
        batches: Iterator[pa.RecordBatch],
        heavy: Broadcast,
        groups: int,
        wave: int,
        n_waves: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the leaf records of the subtrees in ``wave``, packed by bucket for the shuffle."""
        for base, symbols, offsets in iter_blocks(batches, WORDS.dtype):
            starts = self._suffixes(symbols, offsets)
            prefixes, heavy_indices = self._subtrees(symbols, starts, heavy.value)
            lengths = np.minimum(
                offsets[np.searchsorted(offsets, starts, "right")] - starts, self.depth
            )
            # Truncate leaves at the end of a heavy window so they deduplicate: only one per block reaches the subtree.
            # This discards everything past the window, so treat the next suffix as having no preceding word.
            prev_words = np.concatenate([np.zeros(1, np.uint64), symbols])
            (
                lengths[heavy_indices],
                prev_words[starts[heavy_indices]],
                prev_words[starts[heavy_indices] + 1],
            ) = (self.window, 0, 0)
            in_wave = prefixes % np.uint64(n_waves) == wave
            starts = starts[in_wave]
            lengths = lengths[in_wave]
            prefixes = prefixes[in_wave]
            words = sliding_window_view(
                np.pad(symbols, (1, self.depth)), 1 + self.depth
            )[starts]
            words[:, 0] = prev_words[starts]
            words[np.arange(1 + self.depth) > lengths[:, None]] = 0
            is_duplicate = first_occurrence_indices(words) != np.arange(len(words))
            words[is_duplicate] = 0
            leaves = np.rec.fromarrays(
                [base + starts, lengths, is_duplicate, words], self.leaf_type()
            )
            yield from pack_by_bucket(
                np.asarray(leaves),
                np.where(is_duplicate, base + starts, prefixes.view(np.int64)),
                groups,
            )

    def maximal_repeats(self, leaves: np.ndarray) -> pa.Table:
        """Return ``(position, length)`` for all but the first occurrence of each maximal repeat in a subtree group."""
        is_duplicate = leaves["twin"] == 1
        order = (
            pc.sort_indices(rows_to_binary(leaves["words"][:, 1:]))
            .to_numpy()
            .view(np.int64)
        )
        duplicates = {
            name: leaves[name][is_duplicate] for name in ("position", "length")
        }
        leaves = leaves.take(order[~is_duplicate[order]])
        positions = leaves["position"]
        prev_words = leaves["words"][:, 0]
        words = leaves["words"][:, 1:]
        # LCP array: the length of the prefix each leaf shares with the previous one in sorted order.
        lcp = np.zeros(len(leaves), np.int64)
        mismatches = words[1:] != words[:-1]
        lcp[1:] = np.minimum(
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.depth),
            leaves["length"][1:],
        )
        lengths = np.zeros(len(leaves), np.int64)
        extends_left = np.zeros(len(leaves), bool)
        for depth in np.unique(lcp[lcp >= self.window]):
            # A node at this depth spans the leaves between two smaller LCP values. Deeper nodes overwrite its results.
            node_ids = np.cumsum(lcp < depth) - 1
            is_repeat = (
                positions
                > np.minimum.reduceat(positions, np.flatnonzero(lcp < depth))[node_ids]
            )
            lengths[is_repeat] = depth
            extends_left[is_repeat] = (
                (prev_words == prev_words[~is_repeat][node_ids]) & (prev_words != 0)
            )[is_repeat]
        should_emit = (lengths > 0) & (~extends_left | (lengths == self.depth))
        return pa.table(
            {
                "position": np.concatenate(
                    [positions[should_emit], duplicates["position"]]
                ),
                "length": np.concatenate([lengths[should_emit], duplicates["length"]]),
            }
        )


def _find_repeated_spans(
    candidates: RepeatCandidates, tree: _PartitionedSuffixTree, min_wave_bytes: int
) -> DataFrame:
    blocks = candidates.blocks.select("block", "symbols", "offsets")
    heavy_prefixes = find_heavy_keys(
        blocks.mapInArrow(tree.sample_prefixes, "key bigint")
    )
    shuffle_bytes = candidates.n_symbols * tree.leaf_type().itemsize
    n_waves = max(
        1, math.ceil(shuffle_bytes / max(candidates.corpus_bytes, min_wave_bytes))
    )
    n_groups = compute_bucket_count(
        blocks.sparkSession, candidates.n_symbols // n_waves, tree.group_suffixes
    )
    mappers = (
        partial(
            tree.send_leaves,
            heavy=heavy_prefixes,
            groups=n_groups,
            wave=w,
            n_waves=n_waves,
        )
        for w in range(n_waves)
    )
    return union_all(
        materialize(
            shuffle_packed_records(
                blocks,
                mapper,
                tree.leaf_type(),
                tree.maximal_repeats,
                "position bigint, length bigint",
            )
        )
        for mapper in mappers
    )


def remove_repeated_words(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
    min_wave_bytes: int = _MIN_WAVE_BYTES,
) -> DataFrame:
    """Remove every word of ``text`` covered by a window of ``window_words`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in the same document.
    Words are split on ASCII whitespace and compared without normalisation. Each output row contains ``doc_id``, the
    document's ``length`` in words, the maximal ``removed`` word spans ``(start, stop)``, and the ``kept`` words joined
    by single spaces. The other parameters limit task memory and on-disk shuffle size; they do not affect the result.

    Null text is treated as empty. Rows with the same ID and text count as one document and get the same result. Null
    IDs sort last, and different texts with the same ID are ordered by hash. Other columns are ignored, and empty input
    returns no rows.
    """
    candidates = find_candidates(docs, WORDS, window_words)
    tree = _PartitionedSuffixTree(
        window_words, window_words + _DEPTH_BEYOND_WINDOW, group_suffixes
    )
    deduplicated = candidates.remove(
        _find_repeated_spans(candidates, tree, min_wave_bytes)
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))
