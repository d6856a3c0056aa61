"""The text operators applied to the stored tables.

Each job reads its whole input from ``<folder>/<table>.parquet`` and returns its
result as a DataFrame.  Texts and lists of ids are summarised by digests, so a
result can be kept and compared without holding the corpus twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.benchmark_overlap import find_test_passages
from sluice.llm.bpe_codec import ColumnCodec
from sluice.llm.collocations import collocations
from sluice.llm.line_dedup import remove_near_lines
from sluice.llm.line_quality import fit_quality, quality_column
from sluice.llm.passages import remove_repeated_passages
from sluice.llm.piece_codec import PieceColumns
from sluice.llm.quality_rules import PARTS, apply_rules, bucket_weights
from sluice.llm.simhash import near_duplicates
from sluice.llm.surrogates import replace_personal_data
from sluice.llm.token_counts import token_count
from sluice.llm.warc import read_warc, write_warc
from sluice.workspace import fresh_root

#: The context length that ``count_tokens`` holds documents against.
CONTEXT_TOKENS = 512


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds the context length."""
    docs = _table(spark, folder, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, vocabulary_path(), F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    codec = ColumnCodec(spark, vocabulary_path())
    encoded = _table(spark, folder, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_and_decode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``encode_and_decode``, with the SentencePiece vocabulary ``piece_bpe_32k.model``."""
    codec = PieceColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = _table(spark, folder, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(F.col("text")).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a third of all, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from a model fitted on labelled ones outside the held-out third."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_test_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Junk counts of every document and whether it reads like the ones labelled good."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels")
    weights = bucket_weights(docs, labels.where("quality = 1").select("doc_id"), parts=PARTS)
    return apply_rules(docs, weights, labels=labels)


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document nearly equal an earlier line, and a digest of the rest."""
    cut = remove_near_lines(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for the personal data in it.

    The key comes from SURROGATE_KEY; without it the surrogates are repeatable but
    not secret, which suits trials on invented data.
    """
    return replace_personal_data(_table(spark, folder, "documents"), os.environ.get("SURROGATE_KEY", "trial"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archives written from it give it back."""
    path = f"{fresh_root(spark, 'warc')}/pages"
    write_warc(_table(spark, folder, "pages"), path, "page_id", "url", "html")
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).try_cast("long")
    return read_warc(spark, path).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(_table(spark, folder, "documents"))
