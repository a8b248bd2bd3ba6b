"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
EMBEDDINGS_SCHEMA = pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())})

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "anchor block cell content copies counts digest doc end ids kept length node offset original "
    "payload pii prefix quality ranges repeats result row score secrets shard start stratum toxic "
    "toxicity version with.dot"
).split()


def generate_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    syllables = "ba ke li mo nu ra sé ti vo zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(24):x}"
    return " ".join(words)


def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows, DOCUMENTS_SCHEMA)).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
    }
    for name, schema in schemas.items():
        pq.write_table(
            table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_document_texts(data_dir: Path) -> dict[int, str]:
    rows = pq.read_table(
        data_dir / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
