"""From raw documents to a plan of packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All but
the last preserve the `documents` schema. See each operator for how it handles edge-case rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.queries import (
    train_toxicity_model,
    build_packing_plan,
    read_corpus_table,
)
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import build_session
from tickloom.sources.scratch import Workspace, release_scratch


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest doc_id in each group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes. Documents left empty are retained."""
    return _recompute_n_chars(remove_repeats(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials."""
    return _recompute_n_chars(redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that packs all documents into 2048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables `documents` and `labels`"
    )
    parser.add_argument("output", help="new location for the packing plan, as Parquet")
    args, spark = parser.parse_args(), build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
