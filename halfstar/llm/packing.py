"""Pack documents into training sequences with first-fit decreasing bin packing.

A document is split into chunks only if it exceeds the sequence length. Chunks are hash-partitioned
into groups of bounded size, and each group is packed independently by one task. Because a group is
a random sample of the chunk lengths, this is almost as efficient as packing the corpus globally.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from halfstar.llm.arrays import ragged_indices, lengths_to_offsets, to_binary_array
from halfstar.llm.scratch import stored_result
from halfstar.llm.texts import (
    iter_chunk_slices,
    release_memory,
    text_bytes,
    valid_text_bytes,
)
from halfstar.llm.tokenizer import ID_TYPE, Encoder
from halfstar.operators.joins import semi_join, anti_join
from halfstar.operators.ordering import with_position
from halfstar.workspace import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
CHUNKS_PER_GROUP = 8192

# Up to this many identical rows may hash to the same group; more frequent ids are salted.
_DUPLICATE_ID_THRESHOLD = 16
_CHUNK_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY, copy BIGINT"


class BinTournamentTree:
    """Tournament tree over bins; each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits, in O(log n); return its bin and offset."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(f"No bin has room for {length} tokens")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return a (bin, offset) row for each length. Equal lengths are placed in input order."""
    tree = BinTournamentTree(len(lengths), capacity)
    placements = np.zeros((len(lengths), 2), np.int64)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        placements[index] = tree.place(lengths[index])
    return placements


def _number_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``copy``, a row number within each heavily duplicated id."""
    texts = docs.select(col("doc_id").cast("long"), valid_text_bytes().alias("text"))
    hot_ids = (
        texts.groupBy("doc_id").count().filter(col("count") > _DUPLICATE_ID_THRESHOLD)
    )
    hot_ids = materialize(hot_ids.drop("count"))
    if hot_ids.isEmpty():
        return texts.withColumn("copy", lit(None).cast("long"))
    numbered = with_position(
        materialize(semi_join(texts, hot_ids)), ["doc_id"], [xxhash64("text")]
    )
    numbered = numbered.select(*texts.columns, col("position").alias("copy"))
    return anti_join(texts, hot_ids).unionByName(numbered, allowMissingColumns=True)


def chunk_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into full-length chunks and a remainder.

    Returns ``doc_id``, the chunk's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its token ``ids`` as little-endian unsigned 32-bit integers. ``copy`` is null unless
    many rows share the ``doc_id``. It then acts as a salt, so that identical rows don't all hash to
    the same group.
    """
    column_names = StructType.fromDDL(_CHUNK_SCHEMA).names

    def chunk_batch(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        doc_idx, chunk_idx = ragged_indices(-(-token_counts // capacity))
        starts = chunk_idx * capacity
        lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
        chunks = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(lengths)
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            token_counts[doc_idx],
            chunks,
        ]
        return pa.record_batch([*columns, batch["copy"].take(doc_idx)], column_names)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer)
            for row_slice in iter_chunk_slices(batch["text"]):
                yield chunk_batch(encoder, batch[row_slice])

    return _number_duplicate_ids(docs).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def estimate_num_groups(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> int:
    """Return enough groups to average at most ``group_pieces`` chunks, at one token per byte."""
    estimated_chunks = F.sum(floor(octet_length(text_bytes()) / capacity) + 1)
    return (docs.agg(estimated_chunks).first()[0] or 0) // group_pieces + 1


def place_pieces(
    pieces: DataFrame,
    groups: int,
    capacity: int = SEQUENCE_LENGTH,
    seed: int = 0,
    key: str = "*",
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset`` columns.

    A hash of the row, or of its ``key`` column, selects the group and breaks ties, so the result is
    deterministic across partitionings and task retries. The upper 32 bits of ``sequence_id`` hold
    the group. Each task loads a whole group into memory, so drop the token ids before calling this.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        chunks = pa.Table.from_struct_array(group["piece"])
        hash_order = np.argsort(group["ticket"].to_numpy())
        placements = first_fit_decreasing(
            chunks["length"].take(hash_order).to_pylist(), capacity
        )
        bins, offsets = placements[np.argsort(hash_order)].T
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return chunks.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    return (
        pieces.select(
            struct("*").alias("piece"), xxhash64(lit(seed), key).alias("ticket")
        )
        .withColumn("group", pmod("ticket", lit(groups)))
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


@stored_result
def _materialize_chunks(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    chunks = chunk_documents(docs, tokenizer, capacity, end_id)
    return chunks.withColumns(
        {"digest": xxhash64(*chunks.columns), "piece_id": monotonically_increasing_id()}
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    group_pieces: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Return :func:`chunk_documents` rows with ``sequence_id`` and ``offset`` instead of ``copy``.

    A null or empty text yields only ``end_id``, and long texts are chunked without truncation.
    Every row is packed, including rows with null or duplicate ids. Columns other than ``doc_id``
    and ``text`` are ignored, and empty input produces empty output. Only chunk lengths are shuffled
    to the packing tasks; the placements are then joined back to the materialized token ids.
    """
    chunks = _materialize_chunks(docs, tokenizer, capacity, end_id)
    lengths = chunks.select("piece_id", "digest", "length")
    num_groups = estimate_num_groups(docs, capacity, group_pieces)
    placements = stored_result(place_pieces)(
        lengths, num_groups, capacity, seed, key="digest"
    )
    packed = chunks.join(placements.drop("digest", "length"), "piece_id")
    return packed.drop("piece_id", "digest", "copy")


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return padded token ``ids`` and the chunks' ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
