"""Report queries over the corpus tables in a data directory: ``documents``, ``benchmark`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from wattshed.llm.archive import Archive
from wattshed.llm.columns import sanitise_text
from wattshed.llm.decontamination import find_contamination
from wattshed.llm.html_extraction import extract_main_text
from wattshed.llm.jaccard_join import compute_jaccard_classes
from wattshed.llm.mixing import mix_sources
from wattshed.llm.quality_rules import apply_quality_rules
from wattshed.llm.secret_scan import find_secrets, format_spans
from wattshed.llm.sharding import assign_shards, rendezvous_shard
from wattshed.llm.tables import load_and_repartition
from wattshed.llm.token_counts import count_tokens
from wattshed.llm.warc import (
    describe_records,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from wattshed.sources.scratch import new_scratch_path, scratch_scope
from wattshed.sources.tables import load_table

CONTEXT_TOKENS = 1024
SHARDS = 8


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind. The digest covers only pattern-matched spans.

    An assignment's span runs from the start of its name to the end of its value.
    """

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        _load_texts(spark, data_dir), with_names=True, keep=["doc_id"]
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(_load_texts(spark, data_dir), keep=["doc_id"])
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, using the extraction wrapper for its host."""
    extracted_df = extract_main_text(
        load_and_repartition(spark, data_dir, "pages"), keep=["page_id", "url"]
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a Jaccard threshold of 0.8 on 5-word shingles."""
    return compute_jaccard_classes(_load_texts(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size (including a separator), checksum, shard and slot with 8 shards, and shard with 9."""
    content = sanitise_text("text").cast("binary")
    metadata_df = _load_texts(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(metadata_df, SHARDS).withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), SHARDS + 1)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and line-removal metrics, and whether it passes the quality filter."""
    docs_df = load_and_repartition(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return apply_quality_rules(docs_df).drop("text", "clean_text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's record after a round trip through the content-addressed archive and WARC files."""
    pages_df = load_table(spark, data_dir, "pages")
    warc_path = new_scratch_path(spark, "warc")
    with scratch_scope(spark):
        archive = Archive(spark, new_scratch_path(spark, "archive"))
        archive.add(build_page_records(pages_df))
        write_warc_files(archive.records(), warc_path)
    id_cols = {
        name: col(name).cast(pages_df.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    }
    return describe_records(read_warc_files(spark, warc_path)).withColumns(id_cols)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's contaminated words and matched benchmark items, by 10-gram or whole shorter item."""
    benchmark_df = load_table(spark, data_dir, "benchmark")
    return find_contamination(
        _load_texts(spark, data_dir), benchmark_df, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's time window and position after interleaving the sources by smoothed weights."""
    return mix_sources(
        load_table(spark, data_dir, "documents").select("doc_id", "source")
    )
