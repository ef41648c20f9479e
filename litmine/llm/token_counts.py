"""How many tokens a text has for a SentencePiece BPE model, without making the tokens.

Each word is merged with a heap and a linked list: the heap hands out the adjacent pair that
was learned first, the list joins it, and every merge takes one from the count of symbols.
Pieces of these models contain a space only at their start, so words are independent and their
counts can be remembered.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from litmine.llm.frames import schema_with
from litmine.llm.recent import Recent, spaced_words

SPACE = "▁"
REMEMBERED = 500_000


class PieceCounter:
    """Token counts by the rules of one model; :meth:`count` takes a whole text."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto.FromString(model)
        spec, kind = proto.normalizer_spec, schema.ModelProto.SentencePiece.Type
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.precompiled_charsmap
                or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
                or not proto.trainer_spec.byte_fallback
                or any(p.type == kind.USER_DEFINED for p in proto.pieces)):
            raise ValueError("only BPE models with byte fallback and without text changes are supported")
        self.ranks = {p.piece: -p.score for p in proto.pieces if p.type == kind.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.ranks):
            raise ValueError("the model has pieces with a space inside")
        self.known = Recent(self._count_word, REMEMBERED)

    def count(self, text: str) -> int:
        """Tokens of ``text`` without begin, end or other added tokens."""
        if not text:
            return 0
        words = None if SPACE in text else spaced_words(text)
        if words is not None:
            return sum(map(self.known.__getitem__, words))
        text = SPACE + text.replace(" ", SPACE)
        return sum(map(self._merge, re.findall(f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n", text)))

    def _count_word(self, word: str) -> int:
        """Tokens of a word and of what stands before it: a line break, or else a space."""
        if word[:1] == "\n":
            return self._merge("\n") + self._merge(word[1:])
        return self._merge(SPACE + word)

    def _merge(self, word: str) -> int:
        ranks, size = self.ranks, len(word)
        symbols, after, before = list(word), list(range(1, size + 1)), list(range(-1, size - 1))
        count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
        heap = [(ranks[word[i:i + 2]], i, word[i:i + 2]) for i in range(size - 1)
                if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, joined = heapq.heappop(heap)
            right = after[left]
            if not symbols[left] or right >= size or symbols[left] + symbols[right] != joined:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = joined, ""
            count -= 1
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
                self._offer(heap, left, joined + symbols[beyond])
            if before[left] >= 0:
                self._offer(heap, before[left], symbols[before[left]] + joined)
        return count

    def _offer(self, heap: list, left: int, joined: str) -> None:
        rank = self.ranks.get(joined)
        if rank is not None:
            heapq.heappush(heap, (rank, left, joined))


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to each row; null and empty texts have none.

    ``model_path`` is a SentencePiece file, by default the one in the folder that the
    environment variable TOKENIZER_DIR names. Its bytes (under a megabyte) travel with the tasks.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    kept = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            counts = [counter.count(value.as_py() or "") for value in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(count, schema_with(kept, n_tokens="long"))
