"""Queries that run each corpus operator with standard parameters on a data directory's tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import pii, secret_scan
from tickloom.llm.jaccard_join import jaccard_join
from tickloom.llm.neighbours import PermutationIndex
from tickloom.llm.packing import pack_pieces, tokenize_into_pieces
from tickloom.llm.quality import apply_quality_rules
from tickloom.llm.repeats import find_repeats
from tickloom.llm.sentence_pieces import encode_pieces
from tickloom.llm.spans import format_findings
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickloom.llm.warc import build_archive_index, read_archives, write_archives
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import scratch_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(recording_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from toxicity model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece to a 2048-token sequence, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _build_scan_report(
    scanned: DataFrame,
    kinds: Sequence[str],
    base_findings: Column,
    all_findings: Column,
):
    def count_findings(kind: str) -> Column:
        return F.size(
            F.filter(base_findings, lambda finding: finding.kind == kind)
        ).cast("long")

    return scanned.select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_findings(base_findings), 256).alias("base_sha256"),
        format_findings(all_findings).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""
    scanned = secret_scan.scan_secrets(read_corpus_table(spark, data_dir))
    kinds = secret_scan.PATTERN_KINDS
    pattern_findings = F.filter("secrets", lambda finding: finding.kind.isin(*kinds))
    return _build_scan_report(scanned, kinds, pattern_findings, F.col("secrets"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the unobfuscated matches, plus all spans."""
    scanned = pii.scan_pii(read_corpus_table(spark, data_dir))
    return _build_scan_report(
        scanned, pii.PII_KINDS, F.col("pii.plain"), F.col("pii.all")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's certified cutoffs."""
    labels = read_corpus_table(spark, data_dir, "labels")
    results = apply_quality_rules(read_corpus_table(spark, data_dir), labels)
    return results.drop("n_lines", "n_upper_words", "n_non_letters")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vec_id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex(vectors).search(vectors.filter(F.col("vec_id") % 50 == 0))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch storage, then read back and index the records."""
    files = write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "warc")
    )
    return build_archive_index(read_archives(files)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated substrings of 200+ bytes and a digest of the rest."""
    with_repeats = find_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return with_repeats.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir)
    return encode_pieces(docs, resolve_tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training split."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
