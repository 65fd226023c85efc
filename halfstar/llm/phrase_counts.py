"""Exact counts of a corpus's frequent words and phrases, by merging counting quotient filters.

1. Texts are read in *shards* of a few MB. Each shard is dictionary-encoded into its distinct words
   and a stream of shard-local ids.
2. The shard dictionaries are aggregated into a vocabulary. Frequent words get dense global ids,
   which are joined back to the shards, so the vocabulary is never broadcast. Infrequent words are
   pruned because they cannot occur in a frequent phrase.
3. Each shard counts its n-grams into :mod:`~halfstar.llm.quotient_filter` filters, one per range.
4. Filters are merged hierarchically. Each level covers more shards and a narrower key range, so a
   task holds about one shard of data at any scale, and no filter shrinks to only a few keys.

Pre-aggregation limits skew: each shard emits a word, phrase or language once, however frequent.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import flatten, to_binary_array
from halfstar.llm.language import UNDETERMINED
from halfstar.llm.quotient_filter import KeyCounts, FilterLayout, count_keys, merge
from halfstar.llm.scratch import stored_result
from halfstar.llm.texts import (
    iter_chunk_slices,
    extract_words,
    byte_membership_mask,
    release_memory,
    text_bytes,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_position
from halfstar.operators.skew import pieces
from halfstar.workspace import materialize

SHARD_BYTES = 8 * 1024**2
# Each merge level has a fan-in of 2 ** MERGE_BITS shards.
MERGE_BITS = 8

# Phrase delimiters end a text segment, which no phrase can cross; word separators only end a word.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_SEPARATORS = b" \t"
# Sentinel in the id stream for segment boundaries and for words too rare to have a global id.
_BOUNDARY_ID = 0
_LOCAL_IDS_PER_ROW = 16_384
# A shard has two row types: dictionary entries, where `place` is the local id, and consecutive
# slices of the id stream, where `place` is the slice's offset.
_SHARD_SCHEMA = (
    "shard BIGINT, place INT, lang STRING, word BINARY, n BIGINT, stream BINARY"
)
_FILTER_SCHEMA = "shard BIGINT, size INT, range BIGINT, filter BINARY"


def _encode_shard(docs: pa.RecordBatch) -> tuple[dict, dict]:
    """Dictionary-encode a shard, returning the dictionary columns and the id stream columns."""
    data, offsets = flatten(docs["text"])
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    words, starts = extract_words(
        data,
        offsets,
        ~byte_membership_mask(data, _PHRASE_DELIMITERS + _WORD_SEPARATORS),
    )
    words = words.dictionary_encode()
    langs = docs["lang"].dictionary_encode()
    lang_idx = np.repeat(
        langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
    )
    encoded_keys = pa.array(
        lang_idx.astype(np.int64) << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    key_idx = encoded_keys.indices.to_numpy()
    distinct_keys = encoded_keys.dictionary.to_numpy()
    dictionary_columns = {
        "place": np.arange(len(distinct_keys)) + 1,
        "lang": langs.dictionary.take(distinct_keys >> 32),
        "word": words.dictionary.take(distinct_keys.astype(np.int32)),
        "n": np.bincount(key_idx),
    }

    is_segment_start = np.zeros(len(starts) + 1, bool)
    for boundaries in (
        offsets,
        np.flatnonzero(byte_membership_mask(data, _PHRASE_DELIMITERS)),
    ):
        is_segment_start[np.searchsorted(starts, boundaries)] = True
    stream = np.insert(key_idx + 1, np.flatnonzero(is_segment_start), _BOUNDARY_ID)
    slice_offsets = np.append(
        np.arange(0, len(stream), _LOCAL_IDS_PER_ROW), len(stream)
    )
    return dictionary_columns, {
        "place": slice_offsets[:-1],
        "stream": to_binary_array(stream, slice_offsets),
    }


def _materialize_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Encode and materialize all shards, so task retries can't mix different shard boundaries."""
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], shard_bytes):
                release_memory()
                shard_id += 1
                for columns in _encode_shard(batch[chunk]):
                    n_rows = len(columns["place"])
                    null_columns = {
                        field.name: pa.nulls(n_rows, field.type) for field in schema
                    }
                    shard_batch = pa.record_batch(
                        null_columns | columns | {"shard": np.full(n_rows, shard_id)}
                    )
                    yield shard_batch.cast(schema)

    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), text_bytes().alias("text"))
    return materialize(texts.mapInArrow(encode_partition, _SHARD_SCHEMA))


@stored_result
def _build_vocabulary(words: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent ``word`` per ``lang`` with a 1-based ``id``, ``n`` and ``lang_words``."""
    word_counts = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    lang_totals = materialize(
        word_counts.groupBy("lang").agg(F.sum("n").alias("lang_words"))
    )
    numbered = with_position(
        word_counts.where(col("n") >= min_count), [], ["word", "lang"]
    )
    word_ids = numbered.select("lang", "word", "n", (col("position") + 1).alias("id"))
    return lookup(word_ids, lang_totals, ["lang"], like=word_counts)


@stored_result
def _map_local_to_global_ids(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each ``shard``'s local ids (``place``) to a global ``id``.

    Each join key has at most one row per shard.
    """
    global_ids = vocabulary.select("lang", "word", "id").hint("shuffle_hash")
    return words.join(global_ids, ["lang", "word"]).select("shard", "place", "id")


def _serialize_filters(
    shard_id: int, layout: FilterLayout, key_counts: KeyCounts
) -> pa.Table:
    filters = dict(layout.encode(key_counts))
    columns = {
        "shard": np.full(len(filters), shard_id, np.int64),
        "size": np.full(len(filters), layout.size, np.int32),
        "range": pa.array(filters.keys(), pa.int64()),
        "filter": pa.array(filters.values(), pa.binary()),
    }
    return pa.table(columns)


def _build_shard_filters(
    streams: DataFrame, id_mappings: DataFrame, layouts: Sequence[FilterLayout]
) -> DataFrame:
    """Build each shard's counting filters for every n-gram size."""

    def count_ngrams(
        key: tuple, stream_slices: pa.Table, id_mapping: pa.Table
    ) -> pa.Table:
        release_memory()
        local_ids = flatten(stream_slices.sort_by("place")["stream"].combine_chunks())[
            0
        ].view(np.int32)
        local_to_global = np.full(local_ids.max() + 1, _BOUNDARY_ID, np.uint64)
        local_to_global[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
        global_ids = local_to_global[local_ids]
        tables = []
        for layout in layouts:
            is_valid_start = np.all(
                [np.roll(global_ids != _BOUNDARY_ID, -i) for i in range(layout.size)],
                axis=0,
            )
            starts = np.flatnonzero(is_valid_start)
            ngram_keys = layout.keys(
                [global_ids[i:][starts] for i in range(layout.size)]
            )
            tables.append(
                _serialize_filters(key[0].as_py(), layout, count_keys(ngram_keys))
            )
        return pa.concat_tables(tables)

    cogrouped = streams.groupBy("shard").cogroup(id_mappings.groupBy("shard"))
    return cogrouped.applyInArrow(count_ngrams, _FILTER_SCHEMA).withColumn(
        "shard", xxhash64("shard")
    )


def _merge_filters(
    filters: pa.Table, id_bits: int, range_bits: int
) -> tuple[FilterLayout, KeyCounts]:
    layout = FilterLayout(filters["size"][0].as_py(), id_bits, range_bits)
    range_id = filters["range"][0].as_py()
    return layout, merge(
        layout.decode(range_id, serialized)
        for serialized in filters["filter"].to_pylist()
    )


def _merge_level(
    filters: DataFrame, id_bits: int, range_bits: int, next_range_bits: int, teams: int
) -> DataFrame:
    """Merge the shards into ``teams`` buckets and split the results into narrower key ranges."""

    def merge_and_split(group: pa.Table) -> pa.Table:
        layout, key_counts = _merge_filters(group, id_bits, range_bits)
        next_layout = FilterLayout(layout.size, id_bits, next_range_bits)
        return _serialize_filters(group["shard"][0].as_py(), next_layout, key_counts)

    bucketed = filters.withColumn("shard", pmod("shard", lit(teams)))
    return bucketed.groupBy("shard", "size", "range").applyInArrow(
        merge_and_split, _FILTER_SCHEMA
    )


def _find_frequent_ngrams(
    filters: DataFrame, id_bits: int, range_bits: int, min_count: int
) -> DataFrame:
    """Merge all filters in each range and return the ``ids`` and ``count`` of frequent n-grams."""

    def merge_and_extract(group: pa.Table) -> pa.Table:
        layout, (keys, counts) = _merge_filters(group, id_bits, range_bits)
        is_frequent = counts >= min_count
        ids = layout.ngrams(keys[:, is_frequent]).T.ravel().view(np.int64)
        id_lists = pa.ListArray.from_arrays(
            np.arange(0, len(ids) + 1, layout.size), ids
        )
        return pa.table({"ids": id_lists, "count": counts[is_frequent]})

    schema = "ids ARRAY<BIGINT>, count BIGINT"
    return materialize(
        filters.groupBy("size", "range").applyInArrow(merge_and_extract, schema)
    )


def _decode_ngrams(
    ngrams: DataFrame, vocabulary: DataFrame, max_words: int
) -> DataFrame:
    """Replace ``ids`` with the corresponding ``words``, and add ``lang`` and ``lang_words``."""
    positions = range(max_words)
    # Pad short phrases with their first id, since null join keys would all go to one partition.
    id_columns = {f"id_{i}": coalesce(get("ids", i), get("ids", 0)) for i in positions}
    decoded = keyed_ngrams = ngrams.withColumns(id_columns)
    for i in positions:
        word_columns = [
            col("id").alias(f"id_{i}"),
            col("word").cast("string").alias(f"word_{i}"),
        ]
        lang_columns = ["lang", "lang_words"] if i == 0 else []
        decoded = lookup(
            decoded,
            vocabulary.select(*word_columns, *lang_columns),
            [f"id_{i}"],
            like=keyed_ngrams,
        )
    words = F.slice(array(*[f"word_{i}" for i in positions]), 1, F.size("ids"))
    return decoded.select("lang", words.alias("words"), "count", "lang_words")


@stored_result
def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    shard_bytes: int = SHARD_BYTES,
    merge_bits: int = MERGE_BITS,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per language.

    Returns ``lang``, ``words``, ``count`` and ``lang_words``, the language's total word count. Each
    ``text`` is ASCII-lowercased and split into segments at line breaks and ``.,;:!?``, then into
    words at spaces and tabs. Occurrences may overlap but never cross a segment boundary.
    ``shard_bytes`` and ``merge_bits`` control task size and don't affect the result.

    A null language is treated as ``und``. Null and empty texts have no words, duplicate rows are
    all counted, and a very long text is never split across shards. Other columns are ignored, and
    empty input produces empty output.
    """
    if max_words < 2:
        raise ValueError(f"Expected phrases of at least 2 words, not {max_words}")
    shards = _materialize_shards(docs, shard_bytes)
    words = shards.where(col("word").isNotNull())
    streams = shards.where(col("n").isNull()).select("shard", "place", "stream")
    vocabulary = _build_vocabulary(words, min_count)
    id_bits = max(vocabulary.count().bit_length(), 1)

    n_shards = streams.where(col("place") == 0).count()
    n_ranges = max(n_shards, min(pieces(docs.sparkSession), 2**merge_bits))
    final_range_bits = (n_ranges - 1).bit_length()
    bits_per_level = [
        *range(merge_bits, final_range_bits, merge_bits),
        final_range_bits,
    ]
    layouts = [
        FilterLayout(size, id_bits, bits_per_level[0])
        for size in range(2, max_words + 1)
    ]
    filters = _build_shard_filters(
        streams, _map_local_to_global_ids(words, vocabulary), layouts
    )
    for range_bits, next_range_bits in pairwise(bits_per_level):
        filters = _merge_level(
            filters,
            id_bits,
            range_bits,
            next_range_bits,
            teams=2 ** (final_range_bits - range_bits),
        )
    ngrams = _find_frequent_ngrams(filters, id_bits, final_range_bits, min_count)
    phrases = _decode_ngrams(ngrams, vocabulary, max_words)
    unigrams = array(col("word").cast("string"))
    return phrases.union(vocabulary.select("lang", unigrams, "n", "lang_words"))
