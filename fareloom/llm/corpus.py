"""Document transformations shared by several operators. All use only built-in Spark functions."""

import codecs
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.sources.scratch import materialize

# Rows sharing a join key are spread over at most this many tasks: one salt per bit of a long.
_NUM_SALTS = 64


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null ``doc_id`` are dropped. Among duplicates, the row whose text sorts last is kept.
    Ids are checked first to avoid shuffling the text when there are no duplicates.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    max_text_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return docs_with_id.groupBy("doc_id").agg(max_text_row.alias("doc")).select("doc.*")


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC-32 of its id as a string. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Return the rows whose key occurs more than once, with the key's minimum ``position`` as ``earliest``.

    Positions are aggregated map-side before the shuffle. The result is replicated only to the salts used
    by the key's rows, so the join spreads a skewed key (say, in a third of all documents) over many tasks.
    """
    salted = df.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)))
    per_key = salted.groupBy(*keys).agg(
        F.min(position).alias("earliest"),
        F.count("*").alias("occurrences"),
        F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    per_salt = per_key.where("occurrences > 1").select(
        *keys, "earliest", F.explode(salts).alias("salt")
    )
    return salted.join(per_salt, [*keys, "salt"]).drop("salt")


def merge_spans(spans: DataFrame, *aggs: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent ``start`` to ``end`` spans, computing ``aggs`` per merged span."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("opens", F.col("start") > max_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    merged = numbered.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggs
    )
    return merged.drop("run")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of ``text`` with ``replacement``. Null ``spans`` leave the text unchanged.

    Spans must be sorted, disjoint and measured in code points. The text is sliced as fixed-width UTF-32,
    so finding an offset does not require a scan from the start.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def extract_gaps(utf32: Column) -> Column:
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: utf32.substr(4 * start + 1, 4 * (end - start)),
        )
        return F.transform(
            segments,
            lambda segment: F.decode(F.concat(byte_order_mark, segment), "UTF-32"),
        )

    encoded_once = F.array(F.encode(text, "UTF-32"))
    return F.when(spans.isNull(), text).otherwise(
        F.array_join(F.transform(encoded_once, extract_gaps)[0], replacement)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> pa.Table:
    """Sample whole texts for classifier training, up to ``max_rows`` rows and ``max_chars`` characters per label.

    ``labels`` has ``doc_id`` and ``label``, and the result adds ``text``. Documents are sampled in order
    of their hashed ids, so the sample does not depend on partitioning. Null labels, empty texts
    and texts longer than a tenth of ``max_chars`` are excluded.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    sizes = texts.select("doc_id", F.length("text").alias("size")).where(
        F.col("size").between(1, max_chars // 10)
    )
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    eligible = materialize(sizes.join(doc_labels, "doc_id"))
    label_counts = materialize(eligible.groupBy("label").count())
    # Each task drops sample keys too high to be selected, leaving a few times max_rows per label to rank.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = eligible.join(label_counts, "label").where(
        sample_key * F.col("count") < 2 * max_rows + 50
    )
    ranked = (
        candidates.select("doc_id", "label", "size", sample_key.alias("lot"))
        .toArrow()
        .sort_by("lot")
    )
    per_label = ranked.to_pandas().groupby("label")["size"]
    within_limits = ranked.filter(
        (
            (per_label.cumcount() < max_rows) & (per_label.cumsum() <= max_chars)
        ).to_numpy()
    )
    sampled = docs.sparkSession.createDataFrame(
        within_limits.select(["doc_id", "label"])
    )
    return (
        texts.join(F.broadcast(sampled), "doc_id")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
