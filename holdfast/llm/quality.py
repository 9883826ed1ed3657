"""A quality classifier built on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector. Its context vector is the sum of its neighbours' index
vectors over the whole corpus, computed in a single unsupervised pass. Words are hashed into a fixed
number of embedding rows, and word shapes (case, suffix and length) are embedded separately, so rare
words still get a meaningful vector. The vectors are pooled per document and fed to a small network.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from holdfast.llm.columns import sanitize_text
from holdfast.llm.examples import (
    MAX_EXAMPLES,
    collect_feature_matrix,
    sample_labelled_texts,
)
from holdfast.llm.network import Network, fit_network
from holdfast.llm.words import Words, to_byte_buffers
from holdfast.llm.workers import iter_chunks, map_texts, tree_sum_partitions

WORD_SHAPE_ROWS = 2039
POOLING_BLOCK_SIZE = 2**14

# Byte classes for word shapes: one each for lowercase, uppercase and digits. Other ASCII bytes map to themselves.
BYTE_CLASSES = np.arange(256)
BYTE_CLASSES[ord("a") : ord("z") + 1] = BYTE_CLASSES[0x80:] = ord("a")
BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class RandomIndex:
    """Sparse random index vectors, with ``non_zeros`` entries of +1 or -1 per word row and shape row."""

    word_rows: int = 8192
    dimensions: int = 48
    non_zeros: int = 4
    seed: int = 0

    @cached_property
    def places(self) -> np.ndarray:
        """The non-zero dimensions of each row. Their signs alternate, starting with +1."""
        draws = np.random.default_rng(self.seed).random(
            (self.word_rows + WORD_SHAPE_ROWS, self.dimensions)
        )
        return np.argsort(draws, axis=1)[:, : self.non_zeros].T.copy()

    def vectors(self) -> np.ndarray:
        vectors = np.zeros((self.places.shape[1], self.dimensions), np.float32)
        for i, dims in enumerate(self.places):
            vectors[np.arange(len(vectors)), dims] = (-1) ** i
        return vectors

    def rows(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of each word and of its shape."""
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
            np.uint64,
            len(words),
        )
        data, offsets = to_byte_buffers(words)
        first, last = offsets[:-1], offsets[1:] - 1
        shapes = np.minimum(np.log2(last - first + 1).astype(np.int64), 5)
        for byte_index in (first, np.maximum(last - 1, first), last):
            shapes = shapes * 256 + BYTE_CLASSES[data[byte_index]]
        return (hashes % self.word_rows).astype(
            np.int64
        ), self.word_rows + shapes % WORD_SHAPE_ROWS

    def accumulate(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Sum the index vectors of adjacent words into context vectors, rotating those of left neighbours."""
        contexts = np.zeros(self.places.shape[1] * self.dimensions, np.int64)
        for chunk in iter_chunks(batches, "text"):
            words = Words.of(chunk["text"])
            is_same_text = np.diff(words.owners()) == 0
            for rows in self.rows(words.distinct):
                left = rows[words.codes[:-1][is_same_text]]
                right = rows[words.codes[1:][is_same_text]]
                for target, neighbour, shift in ((left, right, 0), (right, left, 1)):
                    row_offsets = target * self.dimensions
                    for i, dims in enumerate((self.places + shift) % self.dimensions):
                        contexts += (-1) ** i * np.bincount(
                            row_offsets + dims[neighbour], minlength=len(contexts)
                        )
        return contexts.reshape(-1, self.dimensions)


@dataclass(frozen=True)
class WordVectors:
    index: RandomIndex
    table: np.ndarray

    @property
    def width(self) -> int:
        return 2 * (self.index.dimensions + 2) + 1

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool the word and shape vectors of each text into one feature row.

        Words and shapes each contribute the mean vector, its norm, and the mean cosine similarity of adjacent
        vectors. The last two increase with repetitive text. The final feature is the log word count.
        """
        words, features = Words.of(texts), []
        for rows in self.index.rows(words.distinct):
            sequence = rows[words.codes]
            sums = np.zeros((len(texts), self.index.dimensions))
            cosines = np.zeros(len(texts))
            for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
                for block_start in range(start, end, POOLING_BLOCK_SIZE):
                    vectors = self.table.take(
                        sequence[
                            block_start : min(block_start + POOLING_BLOCK_SIZE + 1, end)
                        ],
                        axis=0,
                    )
                    sums[text_index] += np.einsum("wd->d", vectors[:POOLING_BLOCK_SIZE])
                    cosines[text_index] += np.vdot(vectors[:-1], vectors[1:])
            means = sums / np.maximum(words.lengths, 1)[:, None]
            features += [
                means,
                np.linalg.norm(means, axis=1),
                cosines / np.maximum(words.lengths - 1, 1),
            ]
        return np.column_stack([*features, np.log1p(words.lengths)])


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pooled(texts))

    def score(self, docs: DataFrame, text_col: str = "text") -> Column:
        """Return a column with the probability of label 1 for each text in ``docs``, without a shuffle.

        Null and blank texts are scored as having no words, and identical texts get identical scores. Long
        texts are not truncated, an empty input stays empty, and no other column is read or modified.
        """
        return map_texts(
            docs.sparkSession, sanitize_text(text_col), self.probabilities, "double"
        )


def train_word_vectors(
    docs: DataFrame, index: RandomIndex = RandomIndex(), text_col: str = "text"
) -> WordVectors:
    """Train unit-length vectors on all texts, adding each row's own index vector to keep the rows distinct."""
    contexts = tree_sum_partitions(
        docs.select(sanitize_text(text_col).alias("text")), index.accumulate
    )
    return WordVectors(
        index,
        _l2_normalize(_l2_normalize(contexts) + _l2_normalize(index.vectors())).astype(
            np.float32
        ),
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    index: RandomIndex = RandomIndex(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityClassifier:
    """Train word vectors on all of ``docs``, and the network on at most ``max_examples`` labelled documents.

    See ``sample_labelled_texts`` for how null, duplicate and conflicting labels are handled. Unless both
    classes are present, every text is scored with the smoothed positive rate, which is 0.5 for an empty input.
    """
    vectors = train_word_vectors(docs, index, text_col)
    examples = sample_labelled_texts(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    features, targets = collect_feature_matrix(
        examples, lambda texts, _: vectors.pooled(texts), vectors.width, max_examples
    )
    return QualityClassifier(vectors, fit_network(features, targets))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
