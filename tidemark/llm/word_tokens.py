"""Byte-level BPE over a whole corpus, with each distinct word encoded once.

Texts are split into words by the vocabulary's pattern. A block of documents keeps
which of its words stands at which position, and its distinct words travel to the
task that encodes them for all blocks. Their ids come back and take the words' positions."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import slices
from tidemark.session import new_work_folder
from tidemark.sources.buckets import write_bucketed

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a block; one longer text is a block of its own.
BLOCK = 6_000_000
#: Parts of the words' hash space for each shuffle partition.
PARTS = 4
APART = b"\xff"  # in no UTF-8 text


def rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=1)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def word_encoder(path: str):
    """Encodes a word that is split off already."""
    import tiktoken

    return tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary


@lru_cache(maxsize=1)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes end to end, and where each id's begin and the last ends."""
    pieces = {rank: piece for piece, rank in read_ranks(path).items()}
    ids = range(max(pieces) + 1)
    ends = np.cumsum([0, *(len(pieces.get(i, b"")) for i in ids)])
    return np.frombuffer(b"".join(pieces.get(i, b"") for i in ids), np.uint8), ends


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as their lowest bytes, then the next ones, and so on, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(held: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def gathered(values: np.ndarray, ends: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[ends[i]:ends[i + 1]]`` for each i asked for, end to end, and where each ends."""
    sizes = ends[asked + 1] - ends[asked]
    stops = np.cumsum(sizes)
    shift = np.repeat(ends[asked] - stops + sizes, sizes)
    return values[shift + np.arange(len(shift))], stops


BLOCKS = "block long, doc_ids array<long>, doc_words array<long>, positions binary, words array<binary>"


def split_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of documents as ``BLOCKS``: the number of words in each, which word stands at each position, and
    the block's distinct words dealt to parts by their hash. Words are numbered part by part."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, first = regex.compile(SPLIT).findall, TaskContext.get().partitionId() << 32
        blocks = count(first)

        def block(held: list[tuple[int | None, np.ndarray]], seen: dict[str, int]) -> pa.RecordBatch:
            dealt: list[list[tuple[bytes, int]]] = [[] for _ in range(parts)]
            for word, number in seen.items():
                coded = word.encode()
                dealt[zlib.crc32(coded) % parts].append((coded, number))
            for part in dealt:
                part.sort()
            renumbered = np.empty(len(seen), np.int64)
            renumbered[[number for part in dealt for _, number in part]] = np.arange(len(seen))
            positions = renumbered[np.concatenate([words for _, words in held])]
            row = [next(blocks), [i for i, _ in held], [len(words) for _, words in held], planes(positions),
                   [zlib.compress(APART.join(word for word, _ in part), 1) if part else None for part in dealt]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[x.split()[0] for x in BLOCKS.split(", ")])

        held, seen, size = [], defaultdict(count().__next__), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if held and size + len(text) > BLOCK:
                    yield block(held, seen)
                    held, seen, size = [], defaultdict(count().__next__), 0
                words = split(text)
                held.append((doc_id, np.fromiter(map(seen.__getitem__, words), np.uint32, len(words))))
                size += len(text)
        if held:
            yield block(held, seen)
    return docs.mapInArrow(run, BLOCKS)


ENCODED_WORDS = "block long, part int, counts binary, ids binary"
ENCODED = "doc_id long, n_tokens long, ids binary"


def encode_words(words: DataFrame, ranks: str | None = None) -> DataFrame:
    """Ids for each block's words of a part. All blocks' rows of a part meet in one task, which encodes each distinct word once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(rank_file(ranks))

        class Known(dict):
            def __missing__(self, word: bytes) -> list[int]:
                ids = self[word] = encode(word.decode())
                return ids

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part, blocks in groupby(rows, itemgetter(1)):
            known = Known()
            for block, _, packed in blocks:
                found = [known[word] for word in zlib.decompress(packed).split(APART)]
                counts, ids = np.fromiter(map(len, found), np.int64, len(found)), np.array([i for own in found for i in own], np.int64)
                yield pa.RecordBatch.from_pylist([{"block": block, "part": part, "counts": zlib.compress(planes(counts), 1),
                                                   "ids": zlib.compress(planes(ids), 1)}],
                                                 schema=pa.schema({"block": pa.int64(), "part": pa.int32(), "counts": pa.binary(), "ids": pa.binary()}))
    return words.repartition("part").sortWithinPartitions("part").mapInArrow(run, ENCODED_WORDS)


def _placed(block: pa.Table, words: pa.Table) -> pa.Table:
    """A block's documents with their ids, from those of its words."""
    words = words.sort_by("part")
    joined = lambda name: [from_planes(zlib.decompress(x)) for x in words.column(name).to_pylist()]
    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.empty(0, np.int64), *joined("counts")]))]).astype(np.int64)
    values = np.concatenate([np.empty(0, np.uint32), *joined("ids")]).astype("<u4")
    doc_ids, doc_words, positions = (block.column(c)[0].as_py() for c in ("doc_ids", "doc_words", "positions"))
    positions, start, found = from_planes(positions).astype(np.int64), 0, []
    for size in doc_words:
        found.append(gathered(values, ends, positions[start:start + size])[0].tobytes())
        start += size
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array([len(x) // 4 for x in found], pa.int64()),
                     "ids": pa.array(found, pa.binary())})


def encode_corpus(docs: DataFrame, ranks: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids (``ids``, little-endian unsigned 32-bit) and their number.

    ``ranks`` is the vocabulary's rank file; by default it lies in the folder that TOKENIZER_DIR names. Strings of
    special tokens are ordinary text. A null text is empty and has no ids. Rows with repeated or null ids are encoded
    like others; other columns are ignored."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Bucketed by block, the positions stay where they are when the ids come back.
    blocks = write_bucketed(split_blocks(texts, PARTS * partitions), new_work_folder(spark, "word-blocks"), "block", partitions, "zstd")
    words = encode_words(blocks.select("block", F.posexplode("words").alias("part", "word")).where("word IS NOT NULL"), ranks)
    placed = blocks.select("block", "doc_ids", "doc_words", "positions").groupBy("block").cogroup(words.groupBy("block"))
    return placed.applyInArrow(_placed, ENCODED)


def decode_corpus(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of ``encode_corpus`` with ``decoded``, the bytes that the token-byte table has for their ids."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ends = token_bytes(rank_file(ranks))
        for part in slices(batches, "ids"):
            found = []
            for ids in part.column("ids"):
                found.append(gathered(values, ends, np.frombuffer(ids.as_py(), "<u4").astype(np.int64))[0].tobytes())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*part.schema.names, "decoded"])
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, ENCODED + ", decoded binary")
