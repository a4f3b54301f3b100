"""Load pretrained tokenizer vocabularies from files. This module does no training."""

import base64
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-tokenization regex used by the published byte-level vocabularies. Whitespace runs are split at
# 65,536 characters, since a run of a million would overflow the regex engine's stack.
# Alternatives without a lookahead are grouped so the engine can try them in a single step.
BYTE_LEVEL_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s+"""

# Piece log-probabilities are never this low; a model with such scores stores merge ranks instead.
_MIN_LOG_PROBABILITY = -1000.0


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_piece_scores(path: str) -> Mapping[str, float]:
    """Read a SentencePiece model's log-probabilities, keyed by piece with plain spaces restored.

    Unigram models store them directly. BPE models store only ranks, so Zipf's law is assumed.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    }
    if min(scores.values()) > _MIN_LOG_PROBABILITY:
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE tokenizer, serialized to executors as the contents of its rank file."""

    rank_file: bytes
    pattern: str = BYTE_LEVEL_SPLIT_PATTERN

    @classmethod
    def read(cls, path: str) -> "ByteTokenizer":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        return cls(Path(path).read_bytes())

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text token id, one above the highest rank in the vocabulary."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoder, built lazily on first use."""
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str | None) -> np.ndarray:
        """Return token ids followed by end-of-text, or an empty array for null or empty text."""
        if not text:
            return np.empty(0, np.uint32)
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        return np.append(ids, np.uint32(self.end_of_text))

    def ids(self, text_col: str | Column = "text") -> Column:
        """Tokenize a text column with ``encode``."""

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            token_ids = [self.encode(text.as_py()).view(np.int32) for text in texts]
            return pa.array(token_ids, pa.list_(pa.int32()))

        return _evaluate_once(encoded, text_col)

    def length(self, text_col: str | Column = "text") -> Column:
        """Count the tokens that ``encode`` produces for each value of a text column."""

        @F.arrow_udf("long")
        def encoded_length(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self.encode(text.as_py())) for text in texts], pa.int64()
            )

        return _evaluate_once(encoded_length, text_col)


def _evaluate_once(udf, text_col: str | Column) -> Column:
    """Apply a UDF as nondeterministic so Spark does not re-evaluate it in downstream filters."""
    return udf.asNondeterministic()(text_col)
