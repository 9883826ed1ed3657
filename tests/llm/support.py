"""Helpers for building small test corpora. All texts, IDs and credentials here are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """id key row salt score node root ids word count label digest fingerprint spans start length offset part
kept rank vector first text_sha256 cluster distance code error position entry weight group language draw""".split()

# Nulls, blanks, ties, duplicate rows, a duplicate ID, unusual characters and one very long text.
EDGE_CASE_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, "the  quick\tbrown fox\njumps over the LAZY dog."),
    (3, None),
    (4, ""),
    (5, " \t\n\x0b\x0c\r"),
    (6, "one"),
    (7, "two words"),
    (7, "two words"),
    (
        8,
        "ÉCOLE naïve café 　 日本語 😀😀 \x00 \x1c it's we'll  \n\n 12345 <|endoftext|> ",
    ),
    (8, "another text under the same id"),
    (None, "a row without an id"),
    (-9, "x" * 30_000),
    (2**40, " ".join(f"w{i * i % 1013}" for i in range(70_000))),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a partitioned ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})
    )


def make_vectors_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.int64()
) -> DataFrame:
    """Build a partitioned ``(vec_id, vector)`` DataFrame with extra columns to test for name collisions."""
    ids, vectors = list(zip(*rows)) or ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "vector": pa.array(vectors, pa.list_(element_type)),
        }
    )
    extra_columns = {
        name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES if name != "vector"
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def write_embeddings(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write ``(vec_id, embedding, label)`` rows to the ``embeddings`` table and return the data directory."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / "embeddings.parquet")
    return str(data_dir)


def write_tables(
    data_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write the ``documents`` and ``labels`` tables and return the data directory."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": "test",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in rows
    ]
    document_fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(document_fields)),
        data_dir / "documents.parquet",
    )
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(label_schema.names, row)) for row in labels], label_schema
        ),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_stored_rows(
    data_dir: str, table_name: str = "documents", columns: tuple = ("doc_id", "text")
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison, preserving duplicates."""
    tuples = (
        [tuple(row.values()) for row in rows.toArrow().to_pylist()]
        if isinstance(rows, DataFrame)
        else rows
    )
    return sorted(tuples, key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
