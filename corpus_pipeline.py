"""From raw documents to token ids: the stages of a training corpus.

Each stage works on all that the one before it kept.  ``run`` stores every
stage's result in the session's shared folder and reads it back for the next, so
a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.benchmark_overlap import mark_test_passages
from sluice.llm.bpe_codec import ColumnCodec
from sluice.llm.jobs import held_out, vocabulary_path
from sluice.llm.line_dedup import near_lines, without
from sluice.llm.line_quality import fit_quality, quality_column
from sluice.llm.simhash import near_duplicates
from sluice.workspace import stage_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model finds good rather than bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return docs.where(quality_column(fit_quality(docs, labels), F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that nearly equal an earlier one."""
    lines = near_lines(docs)
    text = F.when(lines["gone"].isNull(), docs["text"]).otherwise(without(docs["text"], lines["gone"]))
    cut = docs.join(lines, "doc_id", "left").select(*((text if c == "text" else docs[c]).alias(c) for c in docs.columns))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    tests = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_test_passages(docs, tests, "__found").where(F.size("__found.hit_words") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the number of tokens and their ids (unsigned 32-bit, little-endian)."""
    ids = docs.select("doc_id", ColumnCodec(spark, vocabulary_path()).encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document that passes all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
