"""Queries that run the operators on the full tables in a data directory and return flat schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from halfstar.functions.numeric import truncating_div
from halfstar.llm.chat import format_chats, parse_chats
from halfstar.llm.collocations import rank_collocations, find_collocations
from halfstar.llm.decontamination import contamination_report
from halfstar.llm.embeddings import near_duplicate_vectors
from halfstar.llm.language import fit_language_model
from halfstar.llm.packing import estimate_num_groups, chunk_documents, place_pieces
from halfstar.llm.periodic_runs import collapse_runs, most_repeated_run
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.scratch import use_small_batches
from halfstar.llm.sharding import assign_shards, build_group_edges
from halfstar.llm.simhash import near_duplicate_groups
from halfstar.llm.tables import is_held_out, read_table
from halfstar.llm.texts import text_bytes
from halfstar.llm.tokenizer import read_tokenizer
from halfstar.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    sample_labelled_texts,
)
from halfstar.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 16
PHRASES_PER_LANGUAGE = 2000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and switch the session to small batches for Python workers."""
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(
        sample_labelled_texts(read_documents(spark, data_dir), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity_model(spark, data_dir).transform(read_documents(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards with equal document counts, co-locating identical texts.

    ``law`` records that the shards are balanced by row count. ``grown_shard`` is null because a
    document's assignment after adding a shard can't be derived from its id.
    """
    text = text_bytes()
    manifest = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    sharded = assign_shards(
        manifest.drop("digest"), build_group_edges(manifest, "digest"), NUM_SHARDS
    )
    balance_mode = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    docs = read_documents(spark, data_dir)
    chunks = chunk_documents(docs, read_tokenizer(TOKENIZER_FILE)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "copy",
    )
    return place_pieces(chunks, estimate_num_groups(docs)).drop("copy")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes covered by 50-byte substrings of earlier documents and hash the remaining text."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted main language, language spans as JSON and holdout flag."""
    docs = read_documents(spark, data_dir)
    predictions = fit_language_model(docs.filter(~is_held_out())).transform(docs)
    held_out = is_held_out().alias("held_out")
    spans = to_json("spans").alias("spans")
    return predictions.select("doc_id", held_out, "lang_pred", "score", spans)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label neighbours (cosine >= 0.98) and its component id."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    collocations = find_collocations(read_documents(spark, data_dir))
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    ranked = rank_collocations(collocations, PHRASES_PER_LANGUAGE).withColumnsRenamed(
        count_aliases
    )
    return ranked.select("lang", "rank", "phrase", *count_aliases.values(), "score")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    collapsed = collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn("strongest", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        truncating_div(1000 * col("strongest.length"), col("strongest.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def chat_report(turns: DataFrame, **options) -> DataFrame:
    """Format and re-parse each conversation, then report sizes and digests of turns and loss text.

    Digests can't be combined across parts, so very long conversations are reassembled first.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_parts(col_name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", col_name)))[col_name], ""
        )

    count_cols = {"n_turns": size("turns"), "formatted_chars": length("formatted")}
    text_cols = {
        "listing": array_join(transform("turns", format_turn), ""),
        "loss": col("loss_text"),
    }
    parts = parse_chats(format_chats(turns, **options)).withColumns(
        count_cols | text_cols
    )
    reassembled = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(*map(F.sum, count_cols), *map(concat_parts, text_cols))
    )
    return (
        parts.filter("is_whole")
        .select("conv_id", *count_cols, *text_cols)
        .union(reassembled)
        .select(
            "conv_id",
            "n_turns",
            sha2("listing", 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
