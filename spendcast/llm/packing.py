"""Pack tokenized documents into training sequences using first-fit decreasing bin packing within random groups."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendcast.functions.draws import SEED, shuffle_key
from spendcast.llm.batches import limit_arrow_batch_size, iter_text_chunks
from spendcast.llm.tables import resolve_vocabulary_path
from spendcast.llm.token_ids import ID_TYPE, Encoder
from spendcast.session import checkpoint, get_shuffle_partitions

SEQUENCE_TOKENS = 1024
PIECES_PER_GROUP = 8192

_BINS_PER_GROUP = 2**32


class BinTree:
    """Tournament tree over equal-capacity bins. Each node stores the maximum free space of any bin in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin with enough free space, and return the bin index and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves, self._room = len(bins), [0] * len(bins) + bins
        for node in reversed(range(1, self._leaves)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str = "byte_bpe_50k.json",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split those longer than `capacity` into full pieces and a remainder.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, and `ids` as
    little-endian uint32 values. A null or empty text yields only `end_id`, and long texts are not truncated. Every row
    is a document, even with a null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    split_batches = partial(
        _tokenize_and_split,
        docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer)),
        capacity,
        end_id,
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = SEED,
) -> DataFrame:
    """Add or replace `sequence_id` and a gapless `offset` within the sequence on the output of `split_into_pieces`.

    Pieces are hash-partitioned into groups of about `pieces_per_group`, regardless of source or text. Each group is
    sorted by descending length, then id and start, and each piece is streamed into the first sequence with enough
    space. Sequence ids are unique but not consecutive. Other columns are preserved.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    group = F.pmod(
        shuffle_key("packing", seed, "doc_id", "start", "doc_tokens"), F.lit(n_groups)
    )
    placement_columns = (group * _BINS_PER_GROUP).alias("sequence_id"), F.lit(0).cast(
        "long"
    ).alias("offset")
    grouped = pieces.select(F.struct("*").alias("piece"), *placement_columns)
    n_partitions = min(n_groups, get_shuffle_partitions(pieces.sparkSession))
    order = ["sequence_id", F.desc("piece.length"), "piece.doc_id", "piece.start"]
    ordered = grouped.repartition(n_partitions, "sequence_id").sortWithinPartitions(
        *order
    )
    return ordered.mapInArrow(
        partial(_pack_first_fit, capacity), grouped.schema
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `pack_pieces` sequence: `ids` padded to `capacity`, unpadded `n_tokens`, and `pieces`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.withColumns(
        {
            "ids": padded,
            "pieces": F.transform("pieces", lambda piece: piece.dropFields("ids")),
        }
    )


def _tokenize_and_split(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = shared.value
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
    ]
    piece_type = pa.struct([*int_fields, ("ids", pa.binary())])
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_chunks(batch["text"], max_rows=len(batch)):
            ids, offsets = encoder.encode(texts)
            pieces = []
            for doc_start, doc_stop in pairwise(offsets.tolist()):
                doc_id = next(doc_ids)
                doc_bytes = ids[doc_start:doc_stop].tobytes() + end_bytes
                n_tokens = doc_stop - doc_start + 1
                for start in range(0, n_tokens, capacity):
                    stop = min(start + capacity, n_tokens)
                    pieces.append(
                        (
                            doc_id,
                            start,
                            stop - start,
                            n_tokens,
                            doc_bytes[start * id_size : stop * id_size],
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))


def _pack_first_fit(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each piece a sequence id and offset. On input, `sequence_id` holds the base id of the piece's group."""
    current_group, bins = None, None
    for batch in batches:
        lengths = batch["piece"].field("length").to_pylist()
        sequence_ids = []
        offsets = []
        for base_id, length in zip(
            batch["sequence_id"].to_pylist(), lengths, strict=True
        ):
            if base_id != current_group:
                current_group, bins = base_id, BinTree(capacity)
            bin_index, offset = bins.place(length)
            sequence_ids.append(base_id + bin_index)
            offsets.append(offset)
        placement_arrays = [
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        yield pa.record_batch([batch["piece"], *placement_arrays], schema=batch.schema)
