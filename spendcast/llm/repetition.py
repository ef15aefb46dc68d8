"""Quality filter that detects repetitive documents using a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import (
    flatten_bytes,
    segment_ids,
    segment_sums,
    split_words,
    with_text_columns,
)

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long, "
    "longest_repeat long, repeat_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Minimum repeat length and the thresholds a document must meet to pass the filter."""

    min_repeat_words: int = 8
    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document. Words are split on ASCII whitespace.

    - `repeat_spans`: the union of all maximal repeats of at least `min_repeat_words`, as half-open ranges of word
      positions. First occurrences are included, and occurrences may overlap.
    - `n_repeat_words`, `repeat_chars`: the number of words and code points in those spans.
    - `covered_fraction`: `repeat_chars` as a fraction of `word_chars`.
    - `longest_repeat`: the length of the longest repeat, in words.
    - `n_words`, `n_symbols` (characters in `SYMBOLS`), `n_dup_lines` (non-blank lines that duplicate an earlier line).
    - `base_failed`: the document has too few words, or too high a percentage of them in repeats.
    - `kept`: not `base_failed`, and within the covered fraction and longest repeat limits. All limits are inclusive.

    Null, empty and blank texts get zero metrics and fail; long texts are not truncated. Rows are evaluated
    independently, including duplicates. Other columns are preserved unless they share a name with an output column.
    Empty input returns an empty DataFrame.
    """
    metrics = with_text_columns(
        docs,
        partial(_compute_repetition_metrics, limits.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_word_percent * n_words
    )
    coverage = F.coalesce(F.try_divide("repeat_chars", "word_chars"), F.lit(0.0))
    within_limits = (coverage <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= limits.max_longest_repeat
    )
    return metrics.withColumns(
        {
            "covered_fraction": coverage,
            "base_failed": failed,
            "kept": ~failed & within_limits,
        }
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with the next.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The ranks from each pass identify equal
    prefixes of that length, so the LCP array can be built from them one bit at a time.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    positions = np.arange(n)
    keys = symbols
    rank, ranks_by_pass = np.full(n + 1, -1), []
    while len(positions):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[positions][sort_order]
        suffix_array[positions] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, positions, 0))
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * (n + 1) + rank[suffixes + 2 ** len(ranks_by_pass)]
        ranks_by_pass.append(rank.astype(np.int32))

    lcp = np.zeros(max(n - 1, 0), np.int64)
    for bit, ranks in reversed(list(enumerate(ranks_by_pass[:-1]))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += 2**bit
    return suffix_array, lcp


def _find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence that is not contained in a longer one.

    The deepest LCP interval containing a suffix gives its longest repeat, which is right-maximal. That repeat can be
    extended to the left only if the repeat at the previous position is longer.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols) + 1, np.int64)
    repeat_lengths[suffix_array + 1] = np.maximum(np.r_[0, lcp], np.r_[lcp, 0])[
        : len(symbols)
    ]
    starts = np.flatnonzero(
        repeat_lengths[1:] >= np.maximum(repeat_lengths[:-1], min_length)
    )
    return starts, repeat_lengths[starts + 1]


def _compute_repetition_metrics(min_length: int, texts: pa.Array) -> dict:
    words, word_offsets = split_words(texts)
    codes = words.indices.to_numpy()
    text_ids = segment_ids(word_offsets)
    # Give each text a disjoint symbol range, so one suffix array covers the batch and no repeat crosses texts.
    starts, lengths = _find_maximal_repeats(
        text_ids * len(words.dictionary) + codes, min_length
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], lengths)

    ends = starts + lengths
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (
        text_ids[starts[1:]] != text_ids[starts[:-1]]
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(starts, word_offsets)
    text_starts = word_offsets[text_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    char_offsets = np.r_[
        0, np.cumsum(pc.utf8_length(words.dictionary).to_numpy()[codes])
    ]
    data, byte_offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(char_offsets[word_offsets]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[data]), byte_offsets)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": segment_sums(ends - starts, span_offsets),
        "repeat_chars": segment_sums(
            char_offsets[ends] - char_offsets[starts], span_offsets
        ),
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
