"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the schema of ``docs`` and pass through columns they do not read. Every stage handles very
long texts without truncation and accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.sources.files import fingerprint, new_scratch_path
from holdfast.sources.inputs import input_path
from holdfast.sources.table import Table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``documents`` and ``labels`` tables.

    ``docs`` does not need to be labelled. Null texts are scored as empty strings, and duplicate rows get the
    same result. If the training data lacks either toxic or clean examples, all documents are kept.
    """
    classifier = jobs.fit_toxicity(spark, sf_dir)
    return (
        docs.where(classifier.score(docs) < jobs.THRESHOLD)
        if classifier.trees.is_informed
        else docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null and blank texts count as duplicates of each other. Identical rows are also deduplicated.
    """
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints.

    Null and blank texts share the fingerprint 0, and identical rows fall in the same cluster.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]`` and adjust ``n_chars`` by the change in length.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 1,024-token sequences. A null text yields only the end-of-text token."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes the Parquet table ``output_dir/<stage>``, which the next stage reads, so losing an
    executor only requires retrying its own tasks. ``output_dir`` defaults to a new subdirectory of the shared
    directory. A rerun with the same ``output_dir`` skips completed stages unless the documents, labels or
    settings have changed.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    settings = (
        jobs.THRESHOLD,
        jobs.SHINGLE_WORDS,
        jobs.MAX_BIT_DISTANCE,
        jobs.WINDOW,
        jobs.PACKING_TOKENIZER,
    )
    cache_key = f"{fingerprint(spark, input_path(sf_dir, 'documents'), input_path(sf_dir, 'labels'))}:{settings}"
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output_dir}/{name}")
        cache_key = f"{cache_key}:{name}"
        docs = (
            table.read()
            if table.has_label(cache_key)
            else table.replace(stage(spark, docs, sf_dir), label=cache_key)
        )
    return docs
