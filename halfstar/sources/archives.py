"""Extract rating and catalogue files from zip archives.

Zip files are not splittable, so Python only decompresses them sequentially and emits blocks of
complete lines. The blocks are repartitioned before the JVM splits and parses them, which keeps one
very large archive from causing a straggler task.
"""

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import lookup, anti_join
from halfstar.operators.ordering import with_position
from halfstar.session import get_shuffle_partitions
from halfstar.sources.folders import uri_to_path
from halfstar.sources.tables import literal_table
from halfstar.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
LINE_ORDER_COLUMNS = ("archive_id", "member_name", "line_no")
BLOCK_CHARACTERS = 1 << 18
# Spark limits a row to 2 GiB, which must also fit the other columns.
MAX_ZIP_BYTES = 2_000_000_000

_BATCH_CHARACTERS = 1 << 23
_BLOCK_SCHEMA = "member_name STRING, first_line_no BIGINT, text STRING, fault STRING"
# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _select_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the ratings and movies members, keeping the last entry for a duplicated name."""
    members_by_name = {
        member.filename: member
        for member in archive.infolist()
        if member.filename.rpartition("/")[2] in (RATINGS_MEMBER, MOVIES_MEMBER)
    }
    return list(members_by_name.values())


def _blocks(zip_bytes: bytes | None, block_characters: int) -> Iterator[dict]:
    """Yield an archive's blocks of lines, ending with an error record if reading fails."""
    if zip_bytes is None:
        yield {"fault": "no content"}
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for member in _select_members(archive):
            line_no = 1
            with io.TextIOWrapper(
                archive.open(member), "utf-8", errors="replace"
            ) as stream:
                while block := stream.read(block_characters) + stream.readline():
                    text = block.removesuffix("\n")
                    yield {
                        "member_name": member.filename,
                        "first_line_no": line_no,
                        "text": text,
                    }
                    line_no += text.count("\n") + 1
    except _ZIP_ERRORS as exc:
        yield {"fault": repr(exc)}


def _extract_blocks(archives_df: DataFrame, block_characters: int) -> DataFrame:
    """Materialize the :func:`_blocks` of each row's ``zip_bytes``, keeping its other columns."""
    passthrough_schema = archives_df.drop("zip_bytes").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_BLOCK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_chars = [], 0
            metadata_rows = batch.drop_columns("zip_bytes").to_pylist()
            for metadata, zip_bytes in zip(
                metadata_rows, batch["zip_bytes"], strict=True
            ):
                for block in _blocks(zip_bytes.as_py(), block_characters):
                    buffer.append(metadata | block)
                    buffered_chars += len(block.get("text", ""))
                    if buffered_chars >= _BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    block_keys = [*passthrough_schema.names, "member_name", "first_line_no"]
    num_partitions = get_shuffle_partitions(archives_df.sparkSession)
    return materialize(
        archives_df.mapInArrow(extract_batches, schema).repartition(
            num_partitions, *block_keys
        )
    )


def _drop_corrupt_archive_blocks(blocks_df: DataFrame) -> DataFrame:
    """Drop the blocks of corrupt archives, keeping only their error records.

    A bad checksum is only detected at the end of a member, after earlier blocks were emitted.
    """
    errors_df = blocks_df.where(col("fault").isNotNull())
    return anti_join(blocks_df, errors_df.select("archive_id").distinct()).unionByName(
        errors_df
    )


def extract_archives(
    archives_df: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Extract archives into blocks of lines and error records, decompressing each member once.

    ``archives_df`` must have ``archive_id``, ``file_name`` and ``zip_bytes``. Pass the result to
    :func:`explode_archive_lines` for the lines or :func:`get_unreadable_archives` for the errors.
    """
    num_partitions = get_shuffle_partitions(archives_df.sparkSession)
    archives_df = archives_df.select("archive_id", "file_name", "zip_bytes")
    if len(archives_df.inputFiles()) < num_partitions:
        archives_df = archives_df.repartition(num_partitions, "archive_id")
    return _drop_corrupt_archive_blocks(_extract_blocks(archives_df, block_characters))


def extract_archive_folder(
    spark: SparkSession, path: str, max_bytes: int = MAX_ZIP_BYTES
) -> DataFrame:
    """Extract all ``.zip`` files under a folder, with the same output as :func:`extract_archives`.

    The extension is case-insensitive, and archive IDs are assigned in path order. Each file is
    decompressed by the task that reads it and its ID is joined to the blocks afterwards, so no zip
    is ever shuffled. Files that are empty or exceed ``max_bytes`` are not opened and get an error
    record.
    """
    options = {"pathGlobFilter": "*.[zZ][iI][pP]", "recursiveFileLookup": True}
    files_df = spark.read.load(path, "binaryFile", **options)
    path_col = uri_to_path(col("_metadata.file_path")).alias("path")
    length_col = col("length")
    contents_df = files_df.where(length_col <= max_bytes).select(
        path_col, col("content").alias("zip_bytes")
    )

    # The scan skips empty files, so they only appear in Spark's input file listing.
    listing_df = literal_table(
        spark, [[uri] for uri in files_df.inputFiles()], "uri STRING"
    )
    numbered_df = with_position(
        listing_df.select(uri_to_path(col("uri")).alias("path")), [], ["path"]
    )
    error_col = when(length_col.isNull(), "empty file").when(
        length_col > max_bytes, "too large"
    )
    archives_df = materialize(
        numbered_df.join(files_df.select(path_col, length_col), "path", "left").select(
            "path",
            (col("position") + 1).alias("archive_id"),
            substring_index("path", "/", -1).alias("file_name"),
            error_col.alias("fault"),
        )
    )
    blocks_df = lookup(
        _extract_blocks(contents_df, BLOCK_CHARACTERS),
        archives_df.drop("fault"),
        ["path"],
    )
    skipped_df = archives_df.dropna(subset="fault")
    return (
        _drop_corrupt_archive_blocks(blocks_df)
        .unionByName(skipped_df, allowMissingColumns=True)
        .drop("path")
    )


def explode_archive_lines(blocks_df: DataFrame) -> DataFrame:
    """Return one row per line, with ``archive_id``, ``member_name``, ``line_no`` and ``line``."""
    return blocks_df.select(
        "archive_id",
        "member_name",
        "first_line_no",
        posexplode(split("text", "\n")).alias("offset", "line"),
    ).select(
        "archive_id",
        "member_name",
        (col("first_line_no") + col("offset")).alias("line_no"),
        "line",
    )


def get_member_lines(blocks_df: DataFrame, basename: str) -> DataFrame:
    """Apply :func:`explode_archive_lines` to the members named ``basename``, in any folder."""
    return explode_archive_lines(
        blocks_df.where(substring_index("member_name", "/", -1) == basename)
    )


def get_unreadable_archives(blocks_df: DataFrame) -> DataFrame:
    """Return the archives that produced no lines because they are missing, truncated or corrupt."""
    return blocks_df.where(col("fault").isNotNull()).select(
        "archive_id", "file_name", "fault"
    )
