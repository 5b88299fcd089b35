"""Exact token counts of whole texts, huge ones included, with bounded memory per encoding."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that are encoded at once, and those that neighbouring chunks share at first.
CHUNK, OVERLAP = 32_768, 256
_SPACE = "▁"  # stands for a space inside pieces


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model gives a text, without begin or end tokens.

    A text longer than a chunk is encoded in overlapping chunks. Two chunks
    are spliced at a position where both have a token boundary and that no
    merge can cross: the characters on its two sides are neighbours in no piece
    of the vocabulary, so the tokens before it don't depend on what follows,
    nor the other way round. If the overlap has no such position, it is
    widened, up to the end of the text if need be. Counts therefore equal
    those of encoding the whole text.
    """

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._chunk, self._overlap = chunk, overlap
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()) if not self._model.is_byte(i))
        self._joined = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}
        # Chunks can be cut anywhere only if the model leaves characters and spaces as they are.
        probe = "   ﬁ  é "
        self._splices = self._model.decode(self._model.encode(probe)) == probe

    def _starts(self, text: str, begin: int) -> list[int]:
        """The position in the whole text of every token of ``text``, which begins at ``begin``."""
        starts, at, left = [], begin - 1, 0  # the model puts a space before the text
        for piece, token in zip(self._model.encode(text, out_type=str), self._model.encode(text), strict=True):
            starts.append(max(at, begin))
            if not self._model.is_byte(token):
                at += len(piece)
                continue
            byte = int(piece[3:5], 16)
            left = left - 1 if left else (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
            at += not left  # the last byte of a character
        return starts

    def _splice(self, text: str, left: set[int], right: set[int], begin: int, end: int) -> int | None:
        """The first position after ``begin`` and before ``end`` where both encodings can be joined."""
        for at in range(begin + 1, end):
            if at in left and at in right and text[at - 1 : at + 1].replace(" ", _SPACE) not in self._joined:
                return at
        return None

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text; 0 for a null or empty one."""
        if not text:
            return 0
        if len(text) <= self._chunk or not self._splices:
            return len(self._model.encode(text))
        total, counted, begin = 0, 0, 0
        border, overlap = self._chunk, self._overlap
        left = self._starts(text[: border + overlap], 0)
        while border < len(text):
            after = min(len(text), border + self._chunk)
            right = self._starts(text[border : after + self._overlap], border)
            cut = self._splice(text, set(left), set(right), border, min(len(text), border + overlap))
            if cut is None:
                # Widen the overlap: encode the left chunk anew, further into the text. If a whole
                # chunk has no splice, double the left one, so that time stays in proportion.
                overlap *= 2
                if overlap > self._chunk:
                    border, overlap = border + max(self._chunk, border - begin), self._chunk
                left = self._starts(text[begin : border + overlap], begin)
                if border + overlap >= len(text):
                    border = len(text)
                continue
            total += sum(counted <= start < cut for start in left)
            counted, begin, border, overlap, left = cut, border, after, self._overlap, right
        return total + sum(start >= counted for start in left)


def token_count_column(docs: DataFrame, model_path: str, text: str = "text") -> Column:
    """The number of tokens of each whole text under the SentencePiece model at ``model_path``.

    The file is read once by the driver and sent to the tasks. Strings that
    look like special tokens are ordinary text. Null and empty texts count 0.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
