"""Job entry points of the form ``job(spark, data_dir)``. Each runs an operator on a full table with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, size

from rankcast.llm import (
    decontamination,
    html_extraction,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from rankcast.llm.corpus import materialize, utf8
from rankcast.llm.pieces import load_vocabulary
from rankcast.llm.segmentation import sample_segmentations
from rankcast.llm.substring_dedup import remove_repeated_words
from rankcast.llm.suffix_dedup import remove_repeated_bytes
from rankcast.sources.tables import read_table
from rankcast.storage import new_shared_path

NUM_SHARDS = 40


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its posterior probability of being good, and whether to keep it."""
    signals = materialize(
        quality.add_quality_signals(_read_documents(spark, data_dir)).drop("text"),
        "quality signals",
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return quality.score_quality(signals).select(
        "doc_id", *base_cols, "kept", "quality_probability", "votes"
    )


def sample_tokenizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations of each document, with their inclusion scores."""
    return sample_segmentations(_read_documents(spark, data_dir), load_vocabulary())


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new ``output_dir`` and return an index of the archived records."""
    output_dir = output_dir or new_shared_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    refers_to = col("original_page_id").alias("refers_to")
    index = warc.index_records(warc.read_archives(spark, output_dir))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "n_segments",
        "problem",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, each covering a contiguous ``doc_id`` range."""
    metadata_cols = (
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    sizes = materialize(
        _read_documents(spark, data_dir).select(*metadata_cols), "sizes"
    )
    assignments = sharding.assign_shards(
        sizes, NUM_SHARDS, col("size"), ["doc_id", "text_crc32"]
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "offset",
    )


def deduplicate_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated spans of 200+ bytes. Return removal counts and a digest of each document's remaining bytes."""
    deduplicated = remove_repeated_bytes(_read_documents(spark, data_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def deduplicate_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later copies of spans of 20+ words. Return removal counts and a digest of each document's remaining text."""
    deduplicated = remove_repeated_words(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training labels and return each document's toxicity probability and toxic passages."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "evidence",
        "passages",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and the number of lines it shares with its nearest neighbour."""
    articles = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "n_lines", "n_shared_lines"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark excerpt, with the matched item ids and minimum edit distance."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    ).drop("text")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. The remaining quarter is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
