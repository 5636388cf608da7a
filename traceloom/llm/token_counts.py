"""Count byte-pair encoding (BPE) tokens using vectorized merges over each batch.

Texts are split into pre-tokens, whose boundaries no token can cross. The distinct pre-tokens of a
batch are encoded together (see `merging`), and their token counts are then summed per text.
"""

from abc import ABC, abstractmethod
from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from traceloom.llm import ragged
from traceloom.llm.batches import compute_text_columns
from traceloom.llm.columns import text_or_empty
from traceloom.llm.merging import MergeTable

_SPACE_MARK = "\u2581"
_SLICE_BYTES = 2 * 2**20
# Used to detect unsupported models: token counts differ if a model normalizes text or is not BPE.
_PROBE_TEXTS = [
    "  Ｗide ﬁ\u00a0and\ttabs  ",
    "\x00\U0010fffd",
    "unbelievabilityishness qzjxwv 1234567",
]


@dataclass(frozen=True)
class Vocabulary(ABC):
    """Base class for a BPE tokenizer's merge table and pre-tokenization rules."""

    merges: MergeTable

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, pre_tokens_per_text = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        counts = self._count_pre_tokens(encoded.dictionary)
        return ragged.segment_sums(
            counts[encoded.indices.to_numpy()], pre_tokens_per_text
        )

    @abstractmethod
    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the number of pre-tokens per text."""

    @abstractmethod
    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""


@dataclass(frozen=True)
class ByteVocabulary(Vocabulary):
    """A byte-level BPE model, with a pre-tokenization regex and a symbol ID for every byte."""

    pattern: str
    symbols: np.ndarray

    @classmethod
    def load(cls, path: str, pattern: str) -> "ByteVocabulary":
        """Load a rank file with one base64-encoded piece and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines())
        ranks = {b64decode(piece): int(rank) for piece, rank in lines}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(ranks)}
        symbols = np.int32([piece_ids[bytes([value])] for value in range(256)])
        return cls(MergeTable.of(ranks), pattern, symbols)

    def _pre_tokens(self, texts):
        matches = map(regex.compile(self.pattern).findall, texts.to_pylist())
        pre_token_lists = pa.array(matches, pa.list_(pa.string()))
        return pre_token_lists.flatten(), pre_token_lists.value_lengths().to_numpy()

    def _count_pre_tokens(self, pre_tokens):
        data, lengths = ragged.from_binary_array(pre_tokens)
        return self.merges.count_survivors(self.symbols[data], lengths)


@dataclass(frozen=True)
class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE model, with a symbol ID for every in-vocabulary code point."""

    code_points: np.ndarray
    symbols: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a `.model` file on the driver; executors do not need the file.

        The model must use byte fallback, prepend a space to each text and do no other normalization.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(piece_ids)
        ]
        _, ranks = np.unique(
            np.negative(model.get_score(piece_ids)), return_inverse=True
        )
        char_symbols = [
            (ord(piece), symbol)
            for symbol, piece in enumerate(pieces)
            if len(piece) == 1
        ]
        vocabulary = cls(
            MergeTable.of(dict(zip(pieces, ranks))), *np.int32(char_symbols).T
        )

        spans_words = any(" " in piece.lstrip(" ") for piece in pieces)
        expected = [len(tokens) for tokens in model.encode(_PROBE_TEXTS, num_threads=1)]
        if spans_words or vocabulary.count(pa.array(_PROBE_TEXTS)).tolist() != expected:
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )
        return vocabulary

    def _pre_tokens(self, texts):
        """Split texts into pre-tokens, each a run of spaces and the word that follows it."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, sizes = ragged.from_binary_array(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_start = is_space > np.roll(is_space, 1)
        is_start[ragged.segment_starts(sizes)[sizes > 0]] = True
        starts = np.flatnonzero(is_start)
        pre_tokens_per_text = ragged.count_per_segment(starts, sizes)
        return (
            ragged.to_binary_array(data, np.diff(starts, append=len(data))),
            pre_tokens_per_text,
        )

    def _count_pre_tokens(self, pre_tokens):
        lengths = pc.utf8_length(pre_tokens.view(pa.large_string())).to_numpy()
        joined = ragged.from_binary_array(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        symbol_lookup = np.full(0x110000, self.merges.none, np.int32)
        symbol_lookup[self.code_points] = self.symbols
        symbols = symbol_lookup[code_points]
        # Byte fallback: an out-of-vocabulary character counts as one token per UTF-8 byte.
        unknown = np.flatnonzero(symbols == self.merges.none)
        extra_bytes = np.zeros(len(symbols), np.int64)
        extra_bytes[unknown] = np.digitize(code_points[unknown], [0x80, 0x800, 0x10000])
        return self.merges.count_survivors(symbols, lengths) + ragged.segment_sums(
            extra_bytes, lengths
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4_096, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) without a shuffle.

    BOS and EOS tokens are not added, and their literal strings are treated as ordinary text. Null
    and empty texts have zero bytes and zero tokens.
    """
    token_counts = compute_text_columns(
        text_col, lambda texts: [vocabulary.count(texts)], "n long", _SLICE_BYTES
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty(text_col)).cast("long"),
            "n_tokens": token_counts["n"],
            "over_limit": token_counts["n"] > limit,
        }
    )
