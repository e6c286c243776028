"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage except the last returns the retained documents with their input columns. Null and empty texts, null IDs,
duplicate rows and empty tables are handled as documented by the stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rankcast.functions.sql import column
from rankcast.llm.corpus import materialize
from rankcast.llm.decontamination import flag_contamination
from rankcast.llm.jobs import read_training_labels
from rankcast.llm.pieces import load_vocabulary
from rankcast.llm.segmentation import sample_segmentations
from rankcast.llm.simhash import drop_near_duplicates
from rankcast.llm.suffix_dedup import remove_repeated_bytes
from rankcast.llm.toxicity import fit_toxicity, score_toxicity
from rankcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents predicted toxic. Keep all if no label is toxic."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return _unpack_passthrough_columns(
        score_toxicity(_pack_passthrough_columns(docs), model).filter("predicted = 0"),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes, and drop documents that become empty as a result.

    Texts with nothing to remove, including null and empty ones, are unchanged. ``n_chars`` is recomputed for the rest.
    """
    deduped_df = remove_repeated_bytes(_pack_passthrough_columns(docs)).filter(
        "n_removed = 0 OR kept_text != ''"
    )
    is_unchanged = col("n_removed") == 0
    deduped_df = deduped_df.withColumn(
        "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length)
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = flag_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged_df.filter("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, returning one row per segmentation."""
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and pack non-text columns into ``others`` so its output cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        struct(*map(column, docs.drop("text").columns)).alias("others"),
    )


def _unpack_passthrough_columns(
    packed_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    return packed_df.select("others.*", "text").select(
        *map(column, original_df.columns)
    )
