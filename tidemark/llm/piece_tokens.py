"""SentencePiece BPE in one pass per word.

Of the encoding of a word's prefix, the last token is enough to know: the token
before it is the last token of a shorter prefix. An automaton finds the pieces
that end at each character. Of these, the one that is the last token is the one
that stays apart from the last token before it when the two are merged on their
own. The ids are then read off from the end."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_tokens import packed

MODEL = "piece_bpe_32k.model"
SPACE = "▁"


class _Characters(dict):
    """Ids of the pieces of one character; -1 for other characters."""

    def __missing__(self, character: str) -> int:
        return -1


class PieceTokens(dict):
    """Encodes texts as the SentencePiece library does with a BPE model, without sampling.

    As a dict it holds the ids of words after their space mark. It is emptied
    when it is full, so a worker's memory is bounded."""

    def __init__(self, model_file: str | None = None, most_words: int = 1_000_000):
        import sentencepiece

        super().__init__()
        path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.most_words = most_words
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(model.get_piece_size())
                   if model.is_unused(i) or model.is_unknown(i) or model.is_control(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.sizes = [len(model.id_to_piece(i)) for i in range(model.get_piece_size())]
        self.characters = _Characters({piece: i for piece, i in self.ids.items() if len(piece) == 1})
        self.single = all(c in self.ids for piece in self.ids for c in piece)
        # Pieces with a space mark inside, runs of marks aside, would join words.
        self.joins_words = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.endings = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1 and self.merged(piece) == [piece]:
                # With each piece: which pieces before it, of those seen so far, it stays apart from.
                self.endings.add_word(piece, (len(piece), i, {}))
        self.endings.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Pieces by the definition: of all neighbours that form a piece, the
        best scored, leftmost pair is merged until there is none."""
        parts = list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def merged_long(self, text: str) -> list[str]:
        """The same pieces as ``merged``, for texts of any length: pairs wait in a heap, so no merge reads all of them."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pairs: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                score = self.scores.get(pair)
                if score is not None:
                    heappush(pairs, (-score, left, pair))

        for i in range(len(parts) - 1):
            offer(i)
        while pairs:
            _, left, pair = heappop(pairs)
            right = after[left]
            # A pair is out of date if one of its parts has been merged since; merged parts are empty.
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part]

    def packed(self, text: str) -> bytes:
        """Ids through the table of each prefix's last token."""
        if SPACE * 2 in text or not self.single:  # runs of marks have equal scores, so the order of merges matters
            return packed([i for piece in self.merged_long(text) for i in self.known(piece)])
        last, settled = [*map(self.characters.__getitem__, text)], -1
        for end, (size, piece, apart) in self.endings.iter(text):
            if end != settled:  # longer pieces come first
                if size <= end:
                    before = last[end - size]
                    stays = apart.get(before)
                    if stays is None:
                        stays = apart[before] = self.stays_apart(before, piece)
                    if not stays:
                        continue
                last[end] = piece
                settled = end
        found, end, sizes = [], len(text) - 1, self.sizes
        while end >= 0:
            piece = last[end]
            if piece < 0:
                found += self.known(text[end])[::-1]
                end -= 1
            else:
                found.append(piece)
                end -= sizes[piece]
        found.reverse()
        return packed(found)

    def stays_apart(self, before: int, piece: int) -> bool:
        """Whether merging the two pieces' characters gives the same two pieces
        again. A character that is no piece (-1) never merges."""
        pair = [self.model.id_to_piece(before), self.model.id_to_piece(piece)] if before >= 0 else []
        return self.merged("".join(pair)) == pair

    def known(self, piece: str) -> list[int]:
        """The piece's id, or one for each of its bytes."""
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def __missing__(self, word: str) -> bytes:
        ids = self.packed(SPACE + word)
        if len(word) <= 64:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids, with begin and end ids."""
        marked = self.model.normalize(text or "")
        begin, end = packed([self.model.bos_id()]), packed([self.model.eos_id()])
        if not marked:
            return begin + end
        if self.joins_words:
            return begin + self.packed(marked) + end
        if SPACE * 2 not in marked and marked[0] == SPACE and marked[-1] != SPACE:
            return begin + b"".join(map(self.__getitem__, marked[1:].split(SPACE))) + end
        return begin + b"".join(map(self.packed, re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked))) + end

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def piece_tokens(model_file: str | None = None) -> PieceTokens:
    """The encoder of this Python process, which tasks one after another share."""
    return PieceTokens(model_file)


ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


def encode_pieces(docs: DataFrame, model_file: str | None = None, doc_id: str = "doc_id", text: str = "text",
                  digests: bool = False) -> DataFrame:
    """Each document's SentencePiece ids (``ids``, little-endian unsigned 32-bit) and the text they decode to.

    With ``digests`` the ids and the text are replaced by their SHA-256 in
    lower-case hex, as ``ids_sha256`` and ``decoded_sha256``. Null texts are
    empty. Rows with repeated or null ids are encoded like others; other
    columns are ignored."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else ENCODED

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model_file)
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [tokens.encode(x.as_py()) for x in part.column(1)]
                decoded = map(tokens.decode, ids)
                found = [[hashlib.sha256(x).hexdigest() for x in ids],
                         [hashlib.sha256(x.encode()).hexdigest() for x in decoded]] if digests else [ids, list(decoded)]
                kinds = [pa.string() if digests else pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     *(pa.array(c, k) for c, k in zip(found, kinds))], names=names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
