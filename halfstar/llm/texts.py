"""Utilities for running vectorized functions over texts in size-bounded chunks.

Texts are never split, so task memory scales with the chunk size or the task's longest text.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    slices_by_size,
    to_binary_array,
)

CHUNK_BYTES = 1024**2

# Content hash column that distinguishes different texts with the same doc_id.
TEXT_KEY = "text_key"

# Sentinel code point for word separators.
WORD_BOUNDARY = 0

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def release_memory() -> None:
    """Release unused Arrow memory, which a reused worker's pools retain from earlier tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_bytes() -> Column:
    """Return the ``text`` column as binary, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def valid_text_bytes() -> Column:
    """Return ``text`` as binary, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).cast("binary")


def text_key() -> Column:
    """Return the hash of ``text``, aliased as ``TEXT_KEY``."""
    return xxhash64(text_bytes()).alias(TEXT_KEY)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide the texts into chunks of roughly ``chunk_bytes``."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, replacing any with the same names."""
    temp_col = unused_column_name(df)
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_computed_columns(
    df: DataFrame,
    text: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from the binary column ``text``.

    ``make_batch_fn`` is called once per task and returns a function that maps a chunk of texts to
    those columns.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield pa.StructArray.from_arrays(
                    batch_fn(texts[chunk]), arrow_type.names
                ).cast(arrow_type)

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for downstream filters.
    computed = arrow_udf(compute_columns, struct_type).asNondeterministic()(text)
    return with_struct_fields(df, computed, struct_type.names)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def extract_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the runs of ``in_word`` bytes in flattened texts and their offsets in ``data``."""
    can_start_word = np.append(True, ~in_word)
    can_start_word[offsets] = True
    is_word_start = in_word & can_start_word[:-1]
    words = to_binary_array(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return words, np.flatnonzero(is_word_start)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and offsets for UTF-8 texts, appending a space to each text."""
    lowercased = pc.utf8_lower(texts.cast(pa.string())).to_pylist()
    code_points = np.frombuffer(
        " ".join([*lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        np.array([len(text) + 1 for text in lowercased])
    )


def hash_word_ngrams(
    code_points: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of the n-grams ending at each position, by ascending n-gram size.

    An n-gram is truncated at the ``WORD_BOUNDARY`` before its word, so it never spans two texts.
    """
    characters = code_points.astype(np.uint64) + np.uint64(1)
    after_boundary = np.flatnonzero(np.roll(code_points, 1) == WORD_BOUNDARY)
    hashes = characters * HASH_MULTIPLIER
    for size in range(1, max(sizes) + 1):
        if size > 1:
            hashes = np.roll(hashes, 1)
            hashes[after_boundary] = HASH_MULTIPLIER
            hashes += characters
            hashes *= HASH_MULTIPLIER
        if size in sizes:
            yield hashes
