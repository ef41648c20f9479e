"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string, the encoding of that prefix ends in exactly one token. A
token that ends at a position is that last token if it stays apart from the last token of the
prefix before it. Storing one token for each prefix is therefore enough to read off the
encoding of any prefix, to append bytes without starting over, and to encode again only near
an edit. Words that begin alike share the encodings of their prefixes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from litmine.llm.frames import schema_with
from litmine.llm.recent import Recent, spaced_words

# Pieces that are encoded separately: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 120_000
LONG_PIECE = 200


class ByteBpe:
    """The tokens of one vocabulary and the order in which they were learned."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        # Python counts four separators as white space that Unicode's property does not have.
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}")).findall
        self.parts: dict[int, tuple[int, int]] = {}
        self.known = Recent(self._encode_word, REMEMBERED)
        self.prefixes = Recent(self._encode_prefix, REMEMBERED)
        self.apart = Recent(self._stays_apart, REMEMBERED)

    @classmethod
    def from_file(cls, content: bytes) -> ByteBpe:
        """From lines of a token in base 64 and its rank."""
        pairs = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        data = self.tokens[token]
        if len(data) == 1:
            return None
        if token not in self.parts:
            pieces = [bytes([b]) for b in data]
            while len(pieces) > 2:
                rank, at = min((self.ranks.get(a + b, len(self.tokens)), i)
                               for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
                pieces[at:at + 2] = [self.tokens[rank]]
            self.parts[token] = self.ranks[pieces[0]], self.ranks[pieces[1]]
        return self.parts[token]

    def _stays_apart(self, border: tuple[int, int]) -> bool:
        """Whether merging never crosses the border between two neighbouring tokens.

        The merges that built the tokens are undone, latest first. At each moment the pair at
        the border must not have been due before the merge that was undone last.
        """
        left, right = border
        due = len(self.tokens)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], due) < due:
                return False
            of_left, of_right = self._parts(left), self._parts(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or of_left is not None and left > right:
                due, left = left, of_left[1]
            else:
                due, right = right + 1, of_right[0]

    def extend(self, data: bytes, last: list[int], start: int) -> None:
        """Fill ``last[i]``, the last token of ``data[:i + 1]``, from position ``start`` on."""
        del last[start:]
        ranks, apart = self.ranks, self.apart
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = ranks.get(data[begin:end])
                if token is not None and (not begin or apart[last[begin - 1], token]):
                    last.append(token)
                    break

    def read_off(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix in ``last``."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if len(data) <= LONG_PIECE:
            return self.prefixes[data]
        last: list[int] = []
        self.extend(data, last, 0)
        return tuple(self.read_off(last))

    def _encode_prefix(self, data: bytes) -> tuple[int, ...]:
        """The same from behind: only the prefixes that a last token leaves are looked at."""
        if data in self.ranks:
            return (self.ranks[data],)
        for begin in range(max(1, len(data) - self.longest), len(data)):
            token = self.ranks.get(data[begin:])
            if token is not None:
                before = self.prefixes[data[:begin]]
                if self.apart[before[-1], token]:
                    return (*before, token)
        raise ValueError("the vocabulary lacks single bytes")

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Tokens of a word and of what stands before it: a line break, or else a space."""
        text = word if word[:1] == "\n" else " " + word
        return tuple(chain.from_iterable(map(self.encode_piece, self.split(text))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, without special tokens."""
        words = spaced_words(text)
        if words is None:
            return list(chain.from_iterable(map(self.encode_piece, self.split(text))))
        first = chain.from_iterable(map(self.encode_piece, self.split(words[0])))
        return [*first, *chain.from_iterable(map(self.known.__getitem__, words[1:]))]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class GrowingPiece:
    """One piece of text whose encoding is kept exact while it grows or is edited."""

    def __init__(self, codec: ByteBpe, data: bytes = b""):
        self.codec, self.data, self.last = codec, data, []
        codec.extend(data, self.last, 0)

    def append(self, data: bytes) -> None:
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of a range of bytes; what stands before it is kept."""
        self.data = self.data[:start] + data + self.data[end:]
        self.codec.extend(self.data, self.last, start)

    def ids(self) -> list[int]:
        return self.codec.read_off(self.last)


@lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteBpe:
    return ByteBpe.from_file(content)


def _read_ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _parts_of(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def encode_texts(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to each row; null and empty texts have no tokens.

    ``ranks_path`` is a rank file, by default the one in the folder that the environment
    variable TOKENIZER_DIR names. Its bytes (under a megabyte) travel with the tasks.
    """
    content, kept = _read_ranks(ranks_path), docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for part in _parts_of(batch):
                column = part.column(part.schema.get_field_index(text))
                ids = [np.array(codec.encode(value.as_py() or ""), np.int32) for value in column]
                offsets = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                 pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists],
                                                 names=[*part.schema.names, "token_ids"])

    return kept.mapInArrow(encode, schema_with(kept, token_ids="array<int>"))


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that each row's ``token_ids`` stand for."""
    content, kept = _read_ranks(ranks_path), encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for part in _parts_of(batch):
                ids = part.column(part.schema.get_field_index("token_ids"))
                data = [codec.decode(value.values.to_numpy().tolist()) if value.is_valid else b""
                        for value in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return kept.mapInArrow(decode, schema_with(kept, decoded="binary"))
