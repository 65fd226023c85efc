"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's full output.
``sf_dir`` is the data directory, with the tables ``documents``, ``labels`` and ``benchmark``. Every
stage processes texts without truncation, drops extra columns regardless of their names, and
returns an empty result for empty input. Running a stage on its own leaves the session configured
with small Arrow batches, since its last step is only evaluated when the caller writes the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.packing import pack_documents
from halfstar.llm.queries import TOKENIZER_FILE, toxicity_model
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.scratch import stored_result, use_small_batches
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tables import COLUMNS, read_table
from halfstar.llm.tokenizer import read_tokenizer

DOCUMENT_COLUMNS = COLUMNS["documents"]


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    A score of exactly 0.3 counts as toxic. Null text is scored as empty text, and duplicate rows
    get the same score.
    """
    use_small_batches(spark)
    scored = toxicity_model(spark, sf_dir).transform(docs.select(*DOCUMENT_COLUMNS))
    return scored.filter(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Texts that are null or have no words form one cluster. Duplicate rows are collapsed to one, and
    distinct texts that tie for the first id are all kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop documents that this leaves empty.

    Passages are cut at character boundaries. Null and empty input texts are kept. Rows with the
    same id are not deduplicated against each other, and rows with a null id are never matched.
    """
    use_small_batches(spark)
    has_removals = size("removed") > 0
    remaining_text = col("kept").cast("string")
    updated_columns = {
        "text": when(has_removals, remaining_text).otherwise(col("text")),
        "n_chars": when(has_removals, length(remaining_text)).otherwise(col("n_chars")),
    }
    deduped = remove_repeats(docs.select(*DOCUMENT_COLUMNS), whole_characters=True)
    return (
        deduped.filter(~has_removals | (length("kept") > 0))
        .withColumns(updated_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Rows with duplicate or null ids are checked independently.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in packed 2048-token sequences.

    Null or empty text yields only the end token, and duplicate rows are all packed. Ties between
    chunks of equal length are broken by content hash.
    """
    use_small_batches(spark)
    chunks = pack_documents(docs, read_tokenizer(TOKENIZER_FILE))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_contaminated),
    ("packing", pack),
]


@stored_result
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages, writing each result as Parquet and then deleting the previous one."""
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _run_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    return _run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)
