import numpy as np
import tiktoken

from tests.llm.rows import table, texts
from tidemark.llm import word_tokens
from tidemark.llm.word_tokens import SPLIT, decode_corpus, encode_corpus, rank_file, read_ranks, split_blocks

#: More odd texts: runs of spaces, contractions, controls, and letters of several scripts.
ROWS = texts() + [(300 + i, t) for i, t in enumerate(
    ["  a   b ", "\n\n x\r\n\t", "it's we'll 'S", "\x00\x1c\x85!", "½ ﬁ ٣ ߐ", " ", "a b　 c", "'", "x" * 2000])]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(rank_file(None)), special_tokens={})
    found = decode_corpus(encode_corpus(table(spark, ROWS))).collect()
    expected = []
    for doc_id, text in ROWS:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()))
    assert sorted(((r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in found), key=repr) == sorted(expected, key=repr)


def test_blocks_are_cut_by_size_and_hold_each_word_once(spark, monkeypatch):
    rows = [(i, "the same words here") for i in range(10)] + [(10, "long " * 100)]
    monkeypatch.setattr(word_tokens, "BLOCK", 60)
    blocks = split_blocks(table(spark, rows).select("doc_id", "text").coalesce(1), 1).collect()
    assert [len(b.doc_ids) for b in blocks] == [3, 3, 3, 1, 1]
    assert len({b.block for b in blocks}) == 5


def test_empty_table(spark):
    assert decode_corpus(encode_corpus(table(spark, []))).count() == 0
