"""SentencePiece BPE encoding by a table of each prefix's last token.

The encoding of a prefix ends in exactly one token, and a token can stand there
only if it is compatible with the last token of the prefix in front of it: the
merges of both, run side by side, leave the two apart. So one pass over the
matches of a vocabulary automaton fills a table of last tokens, and walking it
backwards gives the encoding, without a queue of merges for each text.

No piece joins a space mark to text in front of it, so texts are cut there and
the encodings of frequent words are remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .sharing import share

SPACE = "▁"
_CHUNKS = re.compile(" *[^ \n]+| +|\n")
#: Words remembered before the memory is emptied.
REMEMBERED = 300_000
ROWS_AT_ONCE = 500


class PieceEncoder(dict):
    """Maps a chunk of text to its token ids, as packed 32-bit integers, remembering what it has met."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.processor
        self.model, self.end = model, np.int32(lib.eos_id()).tobytes()
        self.ids, self.scores, self.bytes = {}, {}, {}
        for i in range(lib.get_piece_size()):
            if lib.is_byte(i):
                self.bytes[int(lib.id_to_piece(i)[1:-1], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                self.ids[lib.id_to_piece(i)] = i
                self.scores[lib.id_to_piece(i)] = lib.get_score(i)
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}

    def __reduce__(self) -> tuple:
        return PieceEncoder, (self.model,)

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, leftmost first, until none is a piece."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[pair], left, right, pair))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, pair = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != pair or after[left] != right:
                continue
            parts[left], parts[right] = pair, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part is not None]

    def fits(self, left: str, piece: str) -> bool:
        """Whether the merges of both strings keep them apart as two tokens."""
        whole = [left, piece] if left else [piece]
        fits = self.compatible[left, piece] = self.merged(left + piece) == whole
        return fits

    def pieces(self, text: str) -> list[str]:
        """The encoding of a text with at most one leading space mark."""
        last, known = [""] * (len(text) + 1), self.compatible.get
        for end, piece in self.matches.iter(text):
            end += 1
            if last[end]:
                continue
            start = end - len(piece)
            if start and not last[start]:  # no piece ends there, so that character stands alone
                last[start] = text[start - 1]
            fits = known((last[start], piece))
            if self.fits(last[start], piece) if fits is None else fits:
                last[end] = piece
        out, at = [], len(text)
        while at:
            piece = last[at] or text[at - 1]
            out.append(piece)
            at -= len(piece)
        return out[::-1]

    def __missing__(self, chunk: str) -> bytes:
        spaces = len(chunk) - len(chunk.lstrip(" "))
        pieces = self.pieces(chunk[max(0, spaces - 1) :].replace(" ", SPACE))
        if spaces > 1:  # runs of space marks have the lowest scores and merge last
            rest = pieces[1:] if pieces[0] == SPACE else pieces
            pieces = self.merged(SPACE * (spaces - (rest is pieces))) + rest
        ids = []
        for piece in pieces:
            found = self.ids.get(piece)
            ids += [found] if found is not None else [self.bytes[x] for x in piece.encode("utf-8", "replace")]
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[chunk] = np.array(ids, np.int32).tobytes()
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text, closed by the end id."""
        spaced = " " + text.replace(SPACE, " ") if text else ""
        return np.frombuffer(b"".join(map(self.__getitem__, _CHUNKS.findall(spaced))) + self.end, np.int32)


def with_piece_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (with the end id) and ``decoded``, the text that the ids give back.

    The model is a BPE model with byte fallback, a dummy space in front and no
    other normalisation, read on the driver. A null text is encoded like an
    empty one: only the end id.
    """
    encoder = PieceEncoder(Path(model_file).read_bytes())
    if encoder.processor.encode("a  b") == encoder.processor.encode("a b") or len(encoder.bytes) != 256:
        raise ValueError("the model squeezes spaces or lacks byte fallback")
    shared = share(docs.sparkSession, encoder)
    others = [name for name in docs.columns if name not in ("token_ids", "decoded")]
    schema = T.StructType([docs.schema[name] for name in others]).add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", "string")
    place = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encoder.encode(x) for x in part.column(place).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                decoded = encoder.processor.decode([x.tolist() for x in ids])
                columns = [part.column(name) for name in others]
                yield pa.record_batch([*columns, tokens, pa.array(decoded, pa.string())], schema.names)

    return docs.mapInArrow(encode, schema)
