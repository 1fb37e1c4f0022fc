"""Pipeline from raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``benchmark`` tables, and
processes the full output of the previous stage. Edge cases are handled as each operator documents. Extra columns pass
through every stage, even if their names collide with an operator's output; only ``shard`` and ``slot`` are overwritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wattshed.llm.columns import column
from wattshed.llm.decontamination import find_contamination
from wattshed.llm.jaccard_join import drop_near_duplicates
from wattshed.llm.mixing import mix_sources
from wattshed.llm.numbering import stored_order
from wattshed.llm.quality_rules import apply_quality_rules
from wattshed.llm.sharding import assign_shards
from wattshed.llm.tables import load_and_repartition
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import load_table

SHARDS = 8


def _alias_passthrough_columns(
    docs: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """The columns that an operator needs, and the others under names that it cannot replace."""
    return docs.toDF(
        *[
            name if name in required_columns else f"aside_{index}"
            for index, name in enumerate(docs.columns)
        ]
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select only the columns of ``docs`` and restore their names. Relies on operators keeping input columns first."""
    return df.select(*map(column, df.columns[: len(docs.columns)])).toDF(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones, and clean the rest."""
    cleaned_df = (
        apply_quality_rules(_alias_passthrough_columns(docs, ["text"]))
        .filter("kept")
        .withColumn("text", col("clean_text"))
    )
    return _restore_columns(cleaned_df, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document containing a benchmark passage, since the surrounding text often reveals the answer."""
    overlap_df = find_contamination(
        _alias_passthrough_columns(docs, ["text"]),
        load_table(spark, sf_dir, "benchmark"),
    )
    return _restore_columns(overlap_df.filter(col("n_hit") == 0), docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources to their smoothed weights and sort documents by schedule position."""
    mixed_df = mix_sources(_alias_passthrough_columns(docs, ["doc_id", "source"]))
    return _restore_columns(mixed_df.filter("in_mix").orderBy("position"), docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. Slots follow the stored row order, so each shard is read in mix order."""
    return assign_shards(docs, SHARDS, order=stored_order())


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", interleave_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load_and_repartition(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
