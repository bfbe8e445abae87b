"""``query(spark, corpus_dir)`` entry points that run each operator on a whole corpus with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm import bpe, jaccard, lines, packing, passages, quality, secrets
from fareloom.llm.corpus import is_held_out, read_table
from fareloom.llm.fragments import ID_BYTES, tokenizer_file
from fareloom.llm.language import LanguageModel
from fareloom.llm.toxicity import ToxicityModel

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def passage_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-word passages that are near duplicates of an earlier document's, and report the removed spans."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, corpus_dir).select("doc_id", "text")
    )
    num_removed_chars = F.aggregate(
        "removed_passages",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    formatted_spans = F.transform(
        "removed_passages",
        lambda span: F.concat_ws(":", span["source_id"], span["start"], span["end"]),
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_passages").cast("long").alias("n_removed_passages"),
        num_removed_chars.alias("n_removed_chars"),
        F.array_min("removed_passages.source_id").alias("source_doc_id"),
        F.array_join(formatted_spans, ",").alias("removed_spans"),
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove three-line sequences that occurred earlier in the corpus from each document."""
    return lines.remove_repeated_lines(
        read_table(spark, corpus_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_table(spark, corpus_dir), tokenizer_file(TOKENIZER)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Transitively group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.near_duplicate_groups(
        read_table(spark, corpus_dir), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the labels are held out for evaluation."""
    docs = read_table(spark, corpus_dir)
    held_out = is_held_out(folds=3, fold=1)
    scored = ToxicityModel.fit(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    ).score(docs)
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws(":", span["start"], span["end"])),
        ",",
    )
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        spans.alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = tokenizer_file(RANKS)
    return bpe.decode(bpe.encode(read_table(spark, corpus_dir), ranks), ranks).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's detected credentials as ``kind:start:end``, with counts and digests of the strong findings.

    ``base_sha256`` covers their full match spans, and ``values_sha256`` the value spans without the preceding names.
    """

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def to_value_span(finding: Column, index: Column) -> Column:
        return F.struct(
            finding["value_start"].alias("start"),
            index,
            *(finding[name].alias(name) for name in ("kind", "end")),
        )

    strong_findings = F.filter("findings", lambda finding: finding["strong"])
    return secrets.find_secrets(read_table(spark, corpus_dir)).select(
        "doc_id",
        *(
            count_findings(detector.kind)
            for detector in secrets.DETECTORS
            if detector.strong
        ),
        F.sha2(format_findings(strong_findings), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        F.sha2(
            format_findings(F.array_sort(F.transform(strong_findings, to_value_span))),
            256,
        ).alias("values_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the weighted quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("objections", ",").alias("objections")
    scored = quality.assess_quality(read_table(spark, corpus_dir))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability", failed_rules
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous results. A fifth of the documents are held out of training."""
    docs = read_table(spark, corpus_dir)
    held_out = is_held_out(folds=5, fold=0)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("lang") != F.col("closest_lang")).alias("rejected"),
    )
