"""Near-duplicate detection with SimHash (Charikar, 2002), using vantage-point trees to find similar fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tilewright.llm.arrays import (
    positional_popcount,
    map_text_chunks,
    concat_ranges,
    split_words,
    text_bytes,
)
from tilewright.llm.components import find_component_roots
from tilewright.llm.frames import join_source_rows, row_key, materialize, whole_row_key
from tilewright.llm.vantage_trees import SHARD_ROWS, find_spanning_edges
from tilewright.operators.groups import with_group_summary
from tilewright.operators.joins import enrich

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
_SEED = 42
_SHINGLES_PER_CHUNK = 2**17


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = text_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    buffer = word_bytes.tobytes()
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    row_idx = np.repeat(np.arange(len(texts)), n_shingles)
    bit_counts = np.zeros((len(texts), 64))
    for i in range(0, len(row_idx), _SHINGLES_PER_CHUNK):
        word_idx, chunk_rows = (
            shingle_starts[i : i + _SHINGLES_PER_CHUNK],
            row_idx[i : i + _SHINGLES_PER_CHUNK],
        )
        starts, stops = (
            word_offsets[word_idx],
            word_offsets[np.minimum(word_idx + shingle_words, offsets[chunk_rows + 1])]
            - 1,
        )
        hashes = [
            xxh64_intdigest(buffer[start:stop], _SEED)
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        byte_lanes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        bit_counts += np.hstack(
            [positional_popcount(lane, chunk_rows, len(texts)) for lane in byte_lanes]
        )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and each shingle's words are joined by a single space. A text with fewer than
    ``shingle_words`` words is treated as one shingle. Null and blank texts have fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return map_text_chunks(compute, texts)

    return simhash(text)


def _cluster_by_fingerprint(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``(key, fingerprint, root)`` for each row. Fingerprints are deduplicated before the similarity search."""
    fingerprints = materialize(
        docs.select(
            key.alias("key"), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    edges = find_spanning_edges(
        materialize(fingerprints.select("fingerprint").distinct()),
        max_distance,
        shard_rows,
    )
    clustered = enrich(
        fingerprints,
        find_component_roots(edges).toDF("fingerprint", "root"),
        ["fingerprint"],
    )
    return clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts are grouped together. Duplicate rows and ids
    are preserved. Rows with a null id are included, but ``component_id`` is null only if every id in the component is
    null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    clustered = _cluster_by_fingerprint(
        docs,
        row_key(F.col("doc_id"), F.col("text")),
        shingle_words,
        max_distance,
        shard_rows,
    )
    components = with_group_summary(
        clustered,
        ["root"],
        F.min("key.doc_id").alias("component_id"),
        spread_by=["key"],
    )
    return components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` (nulls last) is kept; ties are broken by row hash.
    """
    clustered = _cluster_by_fingerprint(
        docs, whole_row_key(docs), shingle_words, max_distance, SHARD_ROWS
    )
    return join_source_rows(
        clustered.groupBy("root").agg(F.min("key").alias("key")), docs
    ).select("row.*")
