"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
the last preserve the input columns. Empty input produces empty output. From the second stage on, rows
with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm import jaccard, lines, packing, quality, secrets
from fareloom.llm.corpus import read_table
from fareloom.llm.fragments import tokenizer_file
from fareloom.llm.queries import TOKENIZER
from fareloom.sources.scratch import materialize


def _align_to_docs_schema(docs: DataFrame, rewritten_df: DataFrame) -> DataFrame:
    """Project the rewritten documents onto the columns of ``docs``, recomputing ``n_chars`` if present."""
    with_length_df = rewritten_df.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.select(
        *("`" + name.replace("`", "``") + "`" for name in docs.columns)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = lines.remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _align_to_docs_schema(docs, filtered_df.select("text", "rest.*"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each near-duplicate group (0.8 Jaccard on five-word shingles) and all texts with no words."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped, and null text stays null."""
    return _align_to_docs_schema(docs, secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into 1,024-token sequences and return one row per document segment, with a checksum."""
    segments_df = packing.pack_documents(docs, tokenizer_file(TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
