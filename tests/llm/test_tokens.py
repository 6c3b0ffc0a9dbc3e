import os
import random
import zlib

import numpy as np
import pytest

from tests.llm.rows import prose, table, texts
from tidemark.llm.packing import pack_documents, plan_packing
from tidemark.llm.piece_tokens import PieceTokens, encode_pieces
from tidemark.llm.token_store import pack, read_shards, unpack, write_shards
from tidemark.session import new_work_folder

ROWS = texts()


@pytest.fixture(scope="module")
def ids():
    """Each row's ids by the tokenizers library, with the end id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [x.ids + [2] for x in tokenizer.encode_batch([t or "" for _, t in ROWS], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_give_back_every_id_in_order(spark, ids):
    path = new_work_folder(spark, "test-shards")
    write_shards(table(spark, ROWS), path)
    found = sorted(map(tuple, read_shards(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "ids").collect()),
                   key=lambda r: r[1])
    expected, start = [], 0
    for (i, _), own in sorted(zip(ROWS, ids), key=lambda x: x[0][0]):
        expected.append((i, start, len(own), crc(own), np.array(own, "<u4").tobytes()))
        start += len(own)
    assert [(*r[:4], bytes(r[4])) for r in found] == expected


@pytest.mark.parametrize("values", [[], [5], [7] * 600, [*range(511), 2 ** 32 - 1, 0], [2 ** 32 - 1] * 3 + [1] * 600])
def test_blocks_round_trip(values):
    ids = np.array(values, np.uint32)
    assert unpack(pack(ids) | {"n_ids": len(ids)}).tolist() == values


def test_packing_holds_every_piece_once_without_gaps(spark, ids):
    found = pack_documents(table(spark, ROWS), capacity=256).collect()
    left = sorted((i, piece, start, b - start, crc(own[start:b]))
                  for (i, _), own in zip(ROWS, ids)
                  for piece, (start, b) in enumerate(zip([0, *range(len(own) % 256 or 256, len(own), 256)],
                                                         range(len(own) % 256 or 256, len(own) + 1, 256))))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == left
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) <= 1.03 * -(-sum(map(len, ids)) // 256) + 1


def test_packing_is_optimal_where_dominance_decides():
    plan = plan_packing({7: 2, 3: 2, 6: 1, 4: 1, 10: 3, 5: 2}, 10)
    assert max(p.first + -(-(p.high - p.low) // p.copies) for p in plan) == 7


def test_sentence_pieces_equal_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = [(300 + i, t) for i, t in enumerate([" ", "  a   b ", "▁▁x ▁", "a\tb\r\n", "½ ﬁ", "\x00\x1c!"])]
    found = {(r.doc_id, r.decoded): bytes(r.ids) for r in encode_pieces(table(spark, ROWS + odd)).collect()}
    expected = {}
    for i, t in ROWS + odd:
        own = model.encode(t or "", add_bos=True, add_eos=True)
        expected[i, model.decode(own)] = np.array(own, "<u4").tobytes()
    assert found == expected


def test_long_words_after_runs_of_spaces_take_time_in_proportion():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

    tokens, rng = PieceTokens(), random.Random(3)
    word = "".join(prose(rng, 1000).split())
    for text in ["a  " + word, "a" + " " * 3001 + word, " " * 3000, "  ".join(prose(rng, 300).split())]:
        tokens.scores = Counted(tokens.scores)
        expected = tokens.model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == expected
        assert tokens.scores.lookups < 4 * len(text) + 100


def test_empty_tables(spark):
    none = table(spark, [])
    assert pack_documents(none).count() == encode_pieces(none).count() == 0
    path = new_work_folder(spark, "test-shards")
    write_shards(none, path)
    assert read_shards(spark, path).count() == 0
