"""Byte-level BPE encoding and decoding with a SentencePiece model built directly from a rank file.

Each byte is mapped to one character, so that SentencePiece sees no whitespace and nothing to
normalise. A piece's score is its negative rank, which makes SentencePiece merge the pair with the
lowest rank first, as byte-level BPE does. No training is required.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from holdfast.llm.columns import sanitize_text
from holdfast.llm.protobuf import encode_message
from holdfast.llm.segments import SegmentEncoder, split_ids_by_segment
from holdfast.llm.words import to_binary_array, lengths_to_offsets, to_byte_buffers
from holdfast.llm.workers import CHUNK_BYTES, iter_chunks, map_batches, iter_slices

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_TO_CHARACTER = "".join(chr(0x100 + byte) for byte in range(256))
CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_TO_CHARACTER)
}
REPLACEMENT_BYTES = "�".encode()


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer backed by a serialised SentencePiece model in which each piece's id is its rank."""

    model: bytes

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "ByteBpe":
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError("Ranks must count up from 0 without gaps.")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token.")
        return cls(_serialize_model_proto(tokens))

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Tokenize each row, including duplicates, into ``(id_col, ids)`` without a shuffle.

        Each match of ``SPLIT_PATTERN`` is encoded separately, and there are no special tokens. Null and empty
        texts yield an empty array, and long texts are not truncated. Empty input yields no rows. Other
        columns are ignored, regardless of their names.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _get_codec(self.model).encoder
            for chunk in iter_chunks(batches, "text"):
                ids, offsets = encoder(chunk["text"])
                yield pa.record_batch(
                    {"id": chunk["id"], "ids": pa.ListArray.from_arrays(offsets, ids)}
                )

        texts_df = docs.select(
            F.col(id_col).cast("long").alias("id"),
            sanitize_text(text_col).alias("text"),
        )
        return map_batches(texts_df, encode_batches, "id long, ids array<int>").toDF(
            id_col, "ids"
        )

    def decode(self, encoded_df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Replace the token ids in ``ids_col`` with their decoded bytes.

        A null array decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD. Long arrays
        are not truncated. Other columns pass through, and empty input yields no rows.
        """
        ids = F.coalesce(
            F.col(ids_col).cast("array<long>"), F.array().cast("array<long>")
        )
        input_df = (
            encoded_df.withColumn(ids_col, ids)
            if dict(encoded_df.dtypes)[ids_col] != "array<int>"
            else encoded_df
        )
        col_index = input_df.columns.index(ids_col)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _get_codec(self.model)
            for batch in batches:
                lengths = pc.list_value_length(batch[col_index]).fill_null(0).to_numpy()
                for row_slice in iter_slices(lengths, CHUNK_BYTES // 4):
                    decoded = codec.decode(
                        batch[row_slice][col_index].flatten(),
                        lengths_to_offsets(lengths[row_slice]),
                    )
                    yield batch[row_slice].set_column(col_index, ids_col, decoded)

        return map_batches(
            input_df,
            decode_batches,
            encoded_df.withColumn(ids_col, F.lit(None).cast("binary")).schema,
        )


class _Codec:
    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(self.processor.unk_id())))
        self.piece_ids = {piece: [rank] for rank, piece in enumerate(pieces)}
        self.piece_bytes = np.fromiter(map(len, pieces), np.int64)
        tokens = [
            piece.translate(CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces
        ]
        self.tokens = pa.array([*tokens, REPLACEMENT_BYTES])
        # This regex engine uses the same Unicode version as tiktoken. Newer versions match more letters and digits.
        self.split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self.encoder = SegmentEncoder(self._encode_segments)

    def _encode_segments(self, segments: list[bytes]) -> pa.Array:
        matches = chain.from_iterable(
            self.split(segment.decode()) for segment in segments
        )
        pre_tokens = [_token_to_piece(match.encode()) for match, _ in matches]
        merged_ids = (
            self.processor.encode(pre_tokens, num_threads=1) if pre_tokens else []
        )
        # A pre-token already in the vocabulary maps directly to its id, even if no merge sequence produces it.
        ids = np.fromiter(
            chain.from_iterable(map(self.piece_ids.get, pre_tokens, merged_ids)),
            np.int32,
        )
        return split_ids_by_segment(ids, self.piece_bytes, segments)

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
        unk_id = len(self.tokens) - 1
        ids = ids.fill_null(-1).to_numpy()
        data, token_offsets = to_byte_buffers(
            self.tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        return to_binary_array(data, token_offsets[offsets])


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> _Codec:
    return _Codec(model)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _serialize_model_proto(tokens: list[bytes]) -> bytes:
    """Serialise a ``ModelProto`` in protobuf wire format. The integers are its field numbers and enum values."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        encode_message({1: _token_to_piece(token), 2: -float(rank), 3: normal})
        for rank, token in enumerate(tokens)
    ]
    pieces.append(encode_message({1: "<unk>", 2: 0.0, 3: unknown}))
    trainer_spec = encode_message({3: bpe, 4: len(pieces), 40: len(tokens)})
    # Disable the dummy prefix, whitespace removal and whitespace escaping.
    normalizer_spec = encode_message({1: "identity", 3: False, 4: False, 5: False})
    return b"".join(encode_message({1: piece}) for piece in pieces) + encode_message(
        {2: trainer_spec, 3: normalizer_spec}
    )
