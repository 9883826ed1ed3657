"""Pack tokenised documents into training windows with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open windows at each fill level. Each document is assigned to the level that
minimises the sum of squared counts. This keeps gaps of every size available, so windows can be filled
exactly without lookahead. Each task packs its own partition, so no shuffle is needed.

A piece's position is final once it is placed, so an open window is stored only as a sequence id in its
level's list. Near the end of a partition, documents are split to fit the gaps that would otherwise
remain. The resulting pieces are placed by the same rule.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.columns import sanitize_text
from holdfast.llm.segments import TOKEN_ID_DTYPE, SegmentEncoder, split_ids_by_segment
from holdfast.llm.words import to_binary_array, lengths_to_offsets
from holdfast.llm.workers import iter_chunks, map_batches

PIECES_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Safety factor on the observed tokens-per-byte ratio when estimating the tokens remaining in a partition.
CAUTION = 0.5


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids and its position in a packed sequence."""

    start: int
    length: int
    sequence_id: int
    offset: int


class SumOfSquaresPacker:
    """Tracks the open windows of one task.

    ``levels[h]`` is the number of windows holding exactly ``h`` tokens, and ``room`` is their total free capacity.
    """

    def __init__(self, window: int, first_sequence_id: int = 0):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.room = 0
        self.new_sequences = count(first_sequence_id)

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, where 0 is a new window. Ties go to the fullest level."""
        source_counts = self.levels[: self.window - size + 1]
        target_counts = self.levels[size:]
        source_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        target_delta = 1 + 2 * target_counts
        source_delta[0] = target_delta[-1] = 0
        return self.window - size - int(np.argmin((source_delta + target_delta)[::-1]))

    def place(self, size: int) -> tuple[int, int]:
        """Place ``size`` tokens, at most one full window, and return their sequence id and offset."""
        level = self.best_level(size)
        if level:
            sequence_id = self.open[level].pop()
            self.levels[level] -= 1
        else:
            sequence_id = next(self.new_sequences)
            self.room += self.window
        self.room -= size
        if level + size < self.window:
            self.open[level + size].append(sequence_id)
            self.levels[level + size] += 1
        return sequence_id, level

    def add(self, length: int, upcoming_tokens: float = math.inf) -> Iterator[Piece]:
        """Place a document of ``length`` tokens, with at least ``upcoming_tokens`` more expected after it.

        While enough tokens remain to fill every window, only documents longer than a window are split. After
        that, pieces are sized to close windows at the most common fill level, which reduces the sum of squares most.
        """
        start = 0
        while remaining := length - start:
            size = min(remaining, self.window)
            if self.room and self.room + self.window > remaining + upcoming_tokens:
                size = min(size, int(np.argmax(self.levels[::-1])))
            yield Piece(start, size, *self.place(size))
            start += size


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    fill_gaps: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, start, length, ids, doc_tokens, sequence_id, offset)`` for each piece of each document.

    Each document is encoded with the given ``tokenizers`` file, treating special tokens as plain text, and
    terminated with ``eos_id``; a null or empty text becomes ``eos_id`` only. Duplicate rows are each packed,
    and empty input returns no pieces. ``ids`` holds little-endian 32-bit integers, ``start`` is their
    position in the document and ``offset`` is their position in the sequence.

    With ``fill_gaps``, the last documents of a partition are split to fill the open windows, which costs
    a few extra splits and typically leaves one partial window per task. Rows are packed in id order, so a
    retried task produces the same sequences. A long text spans as many sequences as it needs. Other columns
    are ignored regardless of their names.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(definition)
        packer = SumOfSquaresPacker(window, TaskContext.get().partitionId() << 33)
        total_bytes = seen_bytes = seen_tokens = 0
        for chunk in iter_chunks(batches, "text"):
            sizes = chunk["size"].to_pylist()
            n_size_rows = chunk["has_text"].false_count
            total_bytes += sum(sizes[:n_size_rows])
            if not len(chunk := chunk[n_size_rows:]):
                continue
            ids, offsets = encode(chunk["text"])
            lengths = np.diff(offsets).astype(np.int64) + 1
            placements = []
            for row, (size, length) in enumerate(
                zip(sizes[n_size_rows:], lengths.tolist())
            ):
                seen_bytes = seen_bytes + size
                seen_tokens = seen_tokens + length
                upcoming_tokens = (
                    CAUTION * (total_bytes - seen_bytes) * seen_tokens / seen_bytes
                    if fill_gaps
                    else math.inf
                )
                placements += (
                    (row, *piece) for piece in packer.add(length, upcoming_tokens)
                )
            yield _to_record_batch(
                placements, chunk["id"], lengths, np.insert(ids, offsets[1:], eos_id)
            )

    # Emit a size-only copy of each row, sorted first, so a task knows its partition's total size before packing.
    text = sanitize_text(text_col)
    has_text = F.explode(F.lit([False, True])).alias("has_text")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), text.alias("text")
    ).select("*", has_text)
    rows = rows.selectExpr(
        "id",
        "has_text",
        "octet_length(text) + 1 AS size",
        "if(has_text, text, '') AS text",
    )
    pieces = map_batches(
        rows.sortWithinPartitions("has_text", "id", "text"),
        pack_partition,
        PIECES_SCHEMA,
    )
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences of ``(sequence_id, n_tokens, starts, ids)``.

    ``starts`` holds the piece offsets, for building the attention mask. A sequence is padded to
    ``window`` tokens unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("starts"),
        ids.alias("ids"),
    )


def _to_record_batch(
    placements: list[tuple], doc_ids: pa.Array, doc_tokens: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of pieces from ``(row, *piece)`` tuples, ordered like ``ids``, the token ids of all rows."""
    rows, starts, lengths, sequence_ids, offsets = np.array(placements, np.int64).T
    return pa.record_batch(
        {
            "id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            ),
            "doc_tokens": doc_tokens[rows],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts to token ids and offsets, word by word for plain byte-level BPE."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    if not _is_plain_byte_level(json.loads(definition)):
        return encode_texts
    token_bytes = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )

    def encode_segments(segments: list[bytes]) -> pa.Array:
        words = [segment.decode() for segment in segments]
        (encoding,) = tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return split_ids_by_segment(
            np.array(encoding.ids, TOKEN_ID_DTYPE), token_bytes, segments
        )

    return SegmentEncoder(encode_segments)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not (
            definition["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
