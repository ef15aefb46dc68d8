"""Near-duplicate detection with MinHash: LSH banding, signature filtering, and exact Jaccard verification."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.draws import SEED
from spendcast.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    split_words,
    with_text_columns,
)
from spendcast.llm.components import connected_components, with_components
from spendcast.llm.groups import SimilarityPredicate, find_spanning_links
from spendcast.operators.skew import broadcast_if_small, join_lookup
from spendcast.session import checkpoint

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TOLERATED_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss about 3 in a million pairs at the threshold, and far fewer above it."""

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    tile_bytes: int = 2**20
    seed: int = SEED

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """The number of MinHash values two signatures must share to qualify for exact comparison."""
        threshold = self.min_percent / 100
        return self.hashes * threshold - _TOLERATED_DEVIATIONS * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least `min_percent`. Texts are
    split on ASCII whitespace, with A-Z lowercased. Identical sets are deduplicated first. Sets that share an LSH bucket
    and have similar signatures form candidate clusters, and only candidate texts are reread and compared exactly.

    A null, empty or blank text has no shingles and no links. A text shorter than a shingle yields one shingle, and long
    texts are not truncated. Each id must identify one text: duplicate rows get the same result, and rows with a null
    id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    hashed_docs = with_text_columns(
        docs,
        partial(_compute_signatures, settings),
        "n_shingles long, digest string, signature binary",
    )
    sketches = checkpoint(hashed_docs.drop("text"))
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    unique_sets = checkpoint(
        by_digest.agg(
            F.min("doc_id").alias("id"), F.first("signature").alias("payload")
        )
    )

    buckets = _find_candidate_buckets(unique_sets, settings).join(
        unique_sets.drop("digest"), "id"
    )
    clusters = connected_components(
        find_spanning_links(
            buckets, partial(_make_signature_predicate, settings), settings.tile_bytes
        )
    )
    candidates = clusters.select(
        F.col("component_id").alias("group"),
        F.explode(F.array("id", "component_id")).alias("id"),
    )
    texts = docs.toDF("id", "payload").join(
        broadcast_if_small(candidates.distinct()), "id"
    )
    links = find_spanning_links(
        texts, partial(_make_jaccard_predicate, settings), settings.tile_bytes
    )

    digest_components = with_components(unique_sets.select("digest", "id"), links).drop(
        "id"
    )
    labelled = join_lookup(
        sketches.drop("signature"), digest_components, "digest", "doc_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_kept = component_id == F.col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component of `find_near_duplicates`, with all its columns.

    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    kept_counts = (
        find_near_duplicates(docs, settings)
        .groupBy("doc_id")
        .agg(F.count_if("kept").alias("kept_rows"))
    )
    dropped_or_repeated = checkpoint(kept_counts.filter(F.col("kept_rows") != 1))
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    unique_docs = valid_docs.join(
        broadcast_if_small(dropped_or_repeated.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = dropped_or_repeated.filter(F.col("kept_rows") > 1).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        valid_docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )


def _find_candidate_buckets(
    unique_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return `group` and `id` for LSH buckets with multiple members, deduplicating buckets with identical members."""
    band_bytes = 2 * settings.band_rows
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("payload", band * band_bytes + 1, band_bytes)
        )
        for band in range(settings.bands)
    ]
    bands = unique_sets.select("id", F.explode(F.array(*band_keys)).alias("group"))
    buckets = bands.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    unique_buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("members", "size")
        .agg(F.min("group").alias("group"))
    )
    return bands.join(
        broadcast_if_small(unique_buckets.select("group")), "group", "left_semi"
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero padding after each text stops shingles from spanning texts, and completes the single shingle of a short text.
    n_positions = len(words) + shingle_size * len(texts)
    padded = np.zeros(n_positions + shingle_size, np.uint64)
    padded[np.arange(len(words)) + shingle_size * segment_ids(offsets)] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(n_positions, np.uint64)
    for shift in range(shingle_size):
        shingles = (shingles ^ (shingles >> 32)) * _HASH_MULTIPLIER + padded[
            shift : shift + n_positions
        ]

    shingle_sets = []
    for text_index, (start, stop) in enumerate(pairwise(offsets.tolist())):
        first = start + shingle_size * text_index
        count = max(stop - start - shingle_size + 1, min(stop - start, 1))
        ordered = np.sort(shingles[first : first + count])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _compute_signatures(settings: MinHashSettings, texts: pa.Array) -> dict:
    """Compute MinHash signatures with universal multiply-shift hashing. 16 bits suffice to distinguish the values."""
    shingle_sets = _hash_shingles(texts, settings.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    hashed = np.empty_like(shingles)
    multipliers = np.random.PCG64(settings.seed).random_raw(settings.hashes) | 1
    min_hashes = np.zeros((len(shingle_sets), settings.hashes), np.uint64)
    for hash_index, multiplier in enumerate(multipliers):
        min_hashes[non_empty, hash_index] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=hashed), starts
        )
    return {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_hexdigest(shingle_set.tobytes())
            for shingle_set in shingle_sets
        ],
        "signature": [row.tobytes() for row in (min_hashes >> 16).astype("<u2")],
    }


def _make_signature_predicate(
    settings: MinHashSettings, signatures: pa.Array
) -> SimilarityPredicate:
    min_hashes = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        -1, settings.hashes
    )
    min_matches = settings.min_agreement
    return (
        lambda row, others: (min_hashes[others] == min_hashes[row]).sum(axis=1)
        >= min_matches
    )


def _make_jaccard_predicate(
    settings: MinHashSettings, texts: pa.Array
) -> SimilarityPredicate:
    shingle_sets = _hash_shingles(texts, settings.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
    row_mask = np.zeros(len(shingles), bool)

    def is_similar(row: int, others: np.ndarray) -> np.ndarray:
        row_mask[encoded_sets[row]] = True
        matches = np.flatnonzero(
            row_mask[np.concatenate([encoded_sets[other] for other in others.tolist()])]
        )
        row_mask[encoded_sets[row]] = False
        overlap = np.diff(np.searchsorted(matches, lengths_to_offsets(sizes[others])))
        return (overlap > 0) & (
            100 * overlap
            >= settings.min_percent * (sizes[row] + sizes[others] - overlap)
        )

    return is_similar
