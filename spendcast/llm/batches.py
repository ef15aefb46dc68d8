"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spendcast.sources.tables import parse_schema

CHUNK_BYTES = 2**20
CHUNK_ROWS = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few chunks, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def with_text_columns(
    docs_df: DataFrame,
    compute_fn: Callable[[pa.Array], Mapping],
    schema: str,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply `compute_fn` to each chunk of `text` and add the resulting columns, replacing any with the same name.

    Only the `text` column is sent to Python, with nulls treated as empty strings. Does not trigger a shuffle.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    output_schema = parse_schema(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.StructArray.from_arrays(
                [pa.array(result[field.name], field.type) for field in arrow_type],
                fields=list(arrow_type),
            )
            for result in map(compute_fn, iter_text_chunks(texts, max_rows))
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = docs_df.withColumn(
        temp_col, compute_udf.asNondeterministic()(F.col("text").cast("string"))
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator that consumes and yields row tuples to each partition, for record-by-record file processing."""
    arrow_type = to_arrow_type(parse_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for chunk in iter_row_chunks(batches)
            for row in zip(*chunk.to_pydict().values(), strict=True)
        )
        buffer, buffer_size = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, (str, bytes)) else 8 for value in row
            )
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(process_partition, schema)


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of at most `CHUNK_ROWS` rows."""
    return (
        batch.slice(start, CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), CHUNK_ROWS)
    )


def iter_text_chunks(texts: pa.Array, max_rows: int = CHUNK_ROWS) -> Iterator[pa.Array]:
    """Yield consecutive chunks of texts, with nulls as empty strings. A text over `CHUNK_BYTES` gets its own chunk."""
    texts = texts.cast(pa.large_string())
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield texts[start:stop].fill_null("")
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a large string or large binary array, and the offsets of its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the dictionary-encoded words and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk batches sorted by integer keys on group boundaries, yielding each chunk with its group offsets.

    For many small groups this is much cheaper than one Python call per group. Callers must limit the group size.
    """
    pending = []
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_chunk):
            chunk = pa.concat_batches([*pending, batch.slice(start, rows_per_chunk)])
            key_changed = np.any(
                [np.diff(chunk[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_starts = np.r_[0, np.flatnonzero(key_changed) + 1]
            if group_starts[-1]:
                yield chunk.slice(0, group_starts[-1]), group_starts
            pending = [chunk.slice(group_starts[-1])]
    for chunk in pending:
        yield chunk, np.array([0, len(chunk)])
