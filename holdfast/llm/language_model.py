"""Score texts with a neural language model trained on the full corpus.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. A softmax over
millions of words is too expensive, so token probabilities are class-factored. A log-bilinear model
predicts the token's *unit* (class): the word itself if it is very frequent, otherwise its suffix. Within
a unit, probability is proportional to smoothed word counts, with one share reserved for unseen words.
The model's inputs are the preceding units and the hashes of the preceding words.

The word count table grows with the corpus, so only the most frequent words are sent to the tasks.
This removes most hot keys from the join that looks up all other words. The remaining hot keys, such as
a long URL in every footer or an out-of-vocabulary word, are salted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast.execution import checkpoint, get_shuffle_partitions, stored
from holdfast.llm.columns import sanitize_text
from holdfast.llm.log_bilinear import TOKEN_DTYPE, LogBilinear, ModelShape
from holdfast.llm.words import (
    Words,
    to_binary_array,
    lookup_indices,
    to_byte_buffers,
    segment_sums,
)
from holdfast.llm.workers import (
    CHUNK_BYTES,
    iter_chunks,
    map_batches,
    tree_sum_partitions,
)
from holdfast.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, skewed_lookup_join
from holdfast.sources.files import new_scratch_path

END_TOKEN = ""
SMOOTHING = 0.1
SUFFIX_LENGTH = 2
MAX_FREQUENT_WORD_BYTES = 48
# Matches the seed of Spark's ``xxhash64``.
HASH_SEED = 42
REPLICAS_PER_TASK = 16
# Replica states are summed in fixed point at this resolution, so the sum is order-independent.
RESOLUTION = 2.0**-32
WORD_COUNTS_TYPE = "array<struct<word: string, uses: long>>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters for training the language model.

    ``frequent_words`` caps the word counts sent to every task; rarer words are looked up with a join.
    It does not affect scores.

    ``averagings`` is the number of parameter averaging rounds. Each round's data is split across model
    replicas, which each train on about ``replica_tokens`` tokens and are then averaged.
    """

    context: int = 4
    dimensions: int = 16
    word_context: int = 2
    word_rows: int = 8192
    word_units: int = 128
    ending_units: int = 191
    frequent_words: int = 500_000
    averagings: int = 3
    replica_tokens: int = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens to unit ids: words first, then suffixes, then one catch-all unit.

    Words are identified by their 64-bit hashes, so a word of any length can be a unit.
    """

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray
    word_rows: int

    def of(self, tokens: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Encode each string as ``TOKEN_DTYPE`` (unit id, word embedding row). Pass ``hashes`` to avoid rehashing."""
        hashes = _hash_tokens(tokens) if hashes is None else hashes
        encoded = np.empty(len(tokens), TOKEN_DTYPE)
        word_idx = lookup_indices(pa.array(hashes), self.words)
        suffix_idx = lookup_indices(
            pc.utf8_slice_codeunits(tokens, -SUFFIX_LENGTH), self.endings
        )
        encoded["unit"] = np.select(
            [word_idx >= 0, suffix_idx >= 0],
            [word_idx, len(self.words) + suffix_idx],
            len(self.masses) - 1,
        )
        encoded["word"] = hashes.view(np.uint64) % max(self.word_rows, 1)
        return encoded


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    frequent: pa.Table
    train_tokens: int
    distinct_tokens: int
    units: Vocabulary
    network: LogBilinear

    def score(
        self,
        docs: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
        hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
    ) -> DataFrame:
        """Return ``keep_cols`` and ``(n_tokens, n_known, base_score, score)`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a smoothed
        unigram model. A null or blank text consists of the end token only. Duplicate rows are each scored,
        and long texts are not truncated. Empty input returns no rows, and other columns are ignored regardless
        of their names. The lookup join is salted for words that occur in at least ``hot_key_min_rows`` texts.
        """
        passthrough = F.struct(*keep_cols).alias("kept")
        texts = docs.select(
            passthrough,
            F.monotonically_increasing_id().alias("row"),
            sanitize_text(text_col).alias("text"),
        )
        sum_fields = "n_tokens long, n_known long, log_counts double, log_units double"
        schema = f"kept {texts.schema['kept'].dataType.simpleString()}, row long, {sum_fields}, rare {WORD_COUNTS_TYPE}"
        score_batches = partial(
            _score_batches,
            frequent=self.frequent,
            units=self.units,
            network=self.network,
        )
        with stored(map_batches(texts, score_batches, schema)) as scored:
            rare_words = scored.select("row", F.inline("rare"))
            rare_counts = skewed_lookup_join(
                rare_words,
                self.counts,
                "word",
                find_hot_keys(rare_words, "word", hot_key_min_rows),
            )
            # Rare words were scored as unseen, so add a correction for those found in the count table.
            gain = F.sum(F.col("uses") * F.log10(1 + F.col("count") / SMOOTHING))
            corrections = (
                rare_counts.where(F.col("count") > 0)
                .groupBy("row")
                .agg(F.sum("uses").alias("n"), gain.alias("gain"))
            )
            joined = (
                scored.drop("rare")
                .join(corrections, "row", "left")
                .fillna(0, ["n", "gain"])
            )
            log_counts = F.col("log_counts") + F.col("gain")
            log_total = math.log10(
                self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
            )
            return checkpoint(
                joined.select(
                    "kept.*",
                    "n_tokens",
                    (F.col("n_known") + F.col("n")).alias("n_known"),
                    (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                    (log_counts + F.col("log_units")).alias("score"),
                )
            )


def train_language_model(
    docs: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    counts_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count words and train the model on every token of every row, including duplicate rows.

    A hash of id and text assigns each row to a round and a replica, which spreads out copies of a text.
    Training is therefore deterministic for the same rows, regardless of file layout or cluster. Word counts
    are written to ``counts_dir``, by default a new directory under the shared scratch path. A model trained
    on empty input has an empty vocabulary and assigns every text a log probability of 0.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    spark = docs.sparkSession
    counts_dir = counts_dir or new_scratch_path(spark, "word-counts")
    partial_counts = map_batches(
        texts.select("text"), _count_words_in_batches, "word string, count long"
    )
    partial_counts.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(
        counts_dir
    )
    counts = spark.read.schema("word string, count long").parquet(counts_dir)

    frequent, train_tokens, distinct_tokens = _summarise_word_counts(
        counts, config.frequent_words
    )
    units = _build_vocabulary(counts, train_tokens, distinct_tokens, config)
    network = _train_network(texts, units, train_tokens, config)
    return LanguageModel(
        counts, frequent, train_tokens, distinct_tokens, units, network
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash each string, matching Spark's ``xxhash64``."""
    digests = map(
        xxh64_intdigest, tokens.cast(pa.binary()).to_numpy(False), repeat(HASH_SEED)
    )
    return np.fromiter(digests, np.uint64, len(tokens)).view(np.int64)


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 4 * CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        yield pa.record_batch(
            {
                "word": tokens.distinct.cast(pa.string()),
                "count": np.bincount(tokens.codes),
            }
        )


def _summarise_word_counts(
    counts: DataFrame, max_words: int
) -> tuple[pa.Table, int, int]:
    """Return up to ``max_words`` frequent words sorted by hash, the total token count and the distinct word count.

    The frequency cutoff comes from a log-scale histogram (four buckets per doubling), which avoids a global sort.
    """
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    buckets, n_words, n_tokens = np.array(histogram, np.int64).reshape(-1, 3).T
    cutoff = buckets[np.cumsum(n_words) > max_words].max(initial=-1)
    frequent = counts.where(
        (bucket > int(cutoff)) & (F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    )
    sorted_words = (
        frequent.withColumn("hash", F.xxhash64("word"))
        .toArrow()
        .sort_by("hash")
        .combine_chunks()
    )
    return sorted_words, int(n_tokens.sum()), int(n_words.sum())


def _build_vocabulary(
    counts: DataFrame, n_tokens: int, n_words: int, config: LanguageModelConfig
) -> Vocabulary:
    hashed = counts.withColumn("hash", F.xxhash64("word"))
    top_words = (
        hashed.select("hash", "count")
        .orderBy(F.desc("count"), "hash")
        .limit(config.word_units)
        .toArrow()
    )
    other_words = hashed.where(~F.col("hash").isin(top_words["hash"].to_pylist()))
    suffixes = other_words.groupBy(
        F.right("word", F.lit(SUFFIX_LENGTH)).alias("ending")
    )
    suffix_counts = suffixes.agg(
        F.sum(F.col("count")).alias("tokens"), F.count("*").alias("words")
    )
    top_suffixes = (
        suffix_counts.orderBy(F.desc("tokens"), "ending")
        .limit(config.ending_units)
        .toArrow()
    )

    word_masses = top_words["count"].to_numpy() + SMOOTHING
    suffix_masses = top_suffixes["tokens"].to_numpy() + SMOOTHING * (
        top_suffixes["words"].to_numpy() + 1
    )
    remaining_tokens = (
        n_tokens
        - top_words["count"].to_numpy().sum()
        - top_suffixes["tokens"].to_numpy().sum()
    )
    remaining_mass = remaining_tokens + SMOOTHING * (
        n_words - len(top_words) - top_suffixes["words"].to_numpy().sum() + 1
    )
    words = pa.array(top_words["hash"].to_pylist(), pa.int64())
    suffixes = pa.array(top_suffixes["ending"].to_pylist(), pa.string())
    return Vocabulary(
        words,
        suffixes,
        np.concatenate([word_masses, suffix_masses, [remaining_mass]]),
        config.word_rows,
    )


def _train_network(
    texts: DataFrame, units: Vocabulary, n_tokens: int, config: LanguageModelConfig
) -> LogBilinear:
    """Train for one epoch. Texts are first stored as four bytes per token, so raw text is never shuffled."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            tokens = _tokenize(chunk["text"])
            encoded = units.of(tokens.distinct).view(np.uint32)[tokens.codes]
            yield chunk.select(["draw"]).append_column(
                "tokens",
                to_binary_array(encoded, tokens.offsets * TOKEN_DTYPE.itemsize),
            )

    shape = ModelShape(
        config.context, config.dimensions, config.word_context, config.word_rows
    )
    network = LogBilinear(units.masses / units.masses.sum(), shape)
    n_replicas = max(1, math.ceil(n_tokens / config.averagings / config.replica_tokens))
    n_tasks = min(
        n_replicas,
        max(
            get_shuffle_partitions(texts.sparkSession), n_replicas // REPLICAS_PER_TASK
        ),
    )
    hashed = texts.select(F.xxhash64("id", "text").alias("draw"), "text")
    replica = F.pmod(F.xxhash64("draw"), F.lit(n_replicas)).cast("int").alias("replica")
    with stored(
        map_batches(hashed, encode_batches, "draw long, tokens binary")
    ) as encoded_df:
        for round_idx in range(config.averagings):
            round_df = encoded_df.where(
                F.pmod("draw", F.lit(config.averagings)) == round_idx
            ).select("*", replica)
            partitioned = round_df.repartitionById(
                n_tasks, "replica"
            ).sortWithinPartitions("replica", "draw")
            total = tree_sum_partitions(
                partitioned,
                partial(
                    _train_replicas, start=network, seed=round_idx, all_tokens=n_tokens
                ),
            )
            if total[0]:
                network = network.with_state(total[1:] / total[0])
    return network


def _train_replicas(
    batches: Iterator[pa.RecordBatch], start: LogBilinear, seed: int, all_tokens: int
) -> np.ndarray:
    """Train a partition's replicas and return the fixed-point sum of ``[weight, *(weight * state)]``.

    A replica's weight is its fraction of ``all_tokens``.
    """
    total = np.zeros(1 + len(start.state), np.int64)
    replica_chunks = (
        (replica, batch["tokens"].filter(pc.equal(batch["replica"], replica)))
        for batch in batches
        for replica in batch["replica"].unique().to_pylist()
    )
    for replica, group in groupby(replica_chunks, lambda pair: pair[0]):
        data, offsets = to_byte_buffers(pa.concat_arrays([texts for _, texts in group]))
        network = start.with_state(start.state)
        tokens = data.view(TOKEN_DTYPE)
        network.train(
            tokens,
            offsets // TOKEN_DTYPE.itemsize,
            np.random.default_rng([seed, replica]),
        )
        total += np.rint(
            np.append(1.0, network.state) * (len(tokens) / all_tokens / RESOLUTION)
        ).astype(np.int64)
    return total


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    frequent: pa.Table,
    units: Vocabulary,
    network: LogBilinear,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 2 * CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        hashes = _hash_tokens(tokens.distinct)
        counts = _lookup_frequent_counts(tokens.distinct, hashes, frequent)
        encoded = units.of(tokens.distinct, hashes).take(tokens.codes)
        log_masses = np.log10(units.masses)[encoded["unit"]]
        log_units = (
            network.log_probabilities(encoded, tokens.offsets) / math.log(10)
            - log_masses
        )
        yield pa.record_batch(
            {
                "kept": chunk["kept"],
                "row": chunk["row"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.totals(counts > 0).astype(np.int64),
                "log_counts": tokens.totals(np.log10(counts + SMOOTHING)),
                "log_units": segment_sums(log_units, tokens.offsets),
                "rare": _count_words_per_text(tokens, counts == 0),
            }
        )


def _lookup_frequent_counts(
    words: pa.Array, hashes: np.ndarray, frequent: pa.Table
) -> np.ndarray:
    """Return each word's count from ``frequent``, or 0 if it is not found.

    Hashes only locate candidates, which are then compared as strings. A word missed because of a hash
    collision falls back to the join.
    """
    if not len(frequent):
        return np.zeros(len(words), np.int64)
    order = np.argsort(hashes)
    indices = np.empty(len(words), np.int64)
    indices[order] = np.searchsorted(frequent["hash"].to_numpy()[:-1], hashes[order])
    is_found = pc.equal(frequent["word"].take(indices), words).to_numpy()
    return np.where(is_found, frequent["count"].to_numpy()[indices], 0)


def _count_words_per_text(tokens: Words, word_mask: np.ndarray) -> pa.Array:
    """Return, for each text, the distinct words selected by ``word_mask`` and their occurrence counts."""
    n_distinct = len(tokens.distinct)
    pairs, counts = np.unique(
        (tokens.owners() * n_distinct + tokens.codes)[word_mask[tokens.codes]],
        return_counts=True,
    )
    text_indices, codes = np.divmod(pairs, n_distinct)
    entries = pa.StructArray.from_arrays(
        [tokens.distinct.take(codes).cast(pa.string()), counts], ["word", "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(tokens.offsets))), entries
    )
