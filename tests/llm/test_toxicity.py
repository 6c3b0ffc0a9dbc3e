import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import prose, table, texts
from tidemark.llm import toxicity
from tidemark.llm.columns import byte_view


def labelled(seed, n):
    """Prose in which made-up insults mark the toxic texts."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, bad = prose(rng, rng.randint(5, 80)).split(" "), rng.random() < 0.2
        for _ in range(2 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["Blorghead", "snarfling", "zqwert"]))
        rows.append((i, " ".join(words), int(bad)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(labelled(1, 1200), "doc_id long, text string, toxic int")
    return toxicity.train_on(rows.drop("toxic"), rows.select("doc_id", "toxic"))


def test_accuracy_on_texts_kept_from_training(spark, model):
    rows = labelled(2, 600)
    found = {r.doc_id: r.score for r in toxicity.score(table(spark, [r[:2] for r in rows]), model).collect()}
    wrong = [i for i, _, bad in rows if (found[i] >= toxicity.TOXIC) != bad]
    assert len(found) == 600 and len(wrong) <= 12
    clean = {r.doc_id for r in toxicity.keep_clean(table(spark, [r[:2] for r in rows]), model).collect()}
    assert clean == {i for i, s in found.items() if s < toxicity.TOXIC}


def test_every_labelled_document_takes_part(spark):
    """One made-up insult is known from few of many documents only, wherever they lie."""
    rows = [(i, f"{'zqwert' if i % 500 == 7 else 'plain'} words", int(i % 500 == 7)) for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []

    def counted(rows, weights, learn=toxicity._round):
        seen.append(rows.count())
        return learn(rows, weights)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_round", counted)
        patch.setattr(toxicity, "_thresholds", lambda rows, model, find=toxicity._thresholds: (
            seen.append(rows.count()), find(rows, model))[1])
        model = toxicity.train_on(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert seen[0] == seen[1] and seen[1] + seen[2] == 20_000
    assert toxicity.keep_clean(table, model).where("toxic = 1").count() == 0
    assert toxicity.keep_clean(table, model).count() == 20_000 - 40


def test_odd_rows_get_a_score(spark, model):
    rows = texts() + [(None, "Blorghead " * 5000)]
    found = toxicity.score(table(spark, rows), model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score(table(spark, []), model).count() == 0


def test_words_do_not_depend_on_their_surroundings(monkeypatch):
    together = toxicity.read_words(*byte_view(pa.array(["Ab cdefghij", None, "", "x", "-ab-", "é"])))
    assert together[1].tolist() == [2, 0, 0, 1, 1, 1]
    assert (together[0][0] == together[0][3]).all() and len(np.unique(together[0][:, 0])) == 4
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 3)
    apart = toxicity.read_many(*byte_view(pa.array(["Ab cdefghij", None, "", "x", "-ab-", "é"])))
    assert (apart[0] == together[0] % toxicity.BUCKETS).all() and (apart[1] == together[1]).all()


def test_labels_of_one_kind_give_a_model_that_rejects_nothing(spark):
    rows = spark.createDataFrame([(1, "a b", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    for labels in (rows, rows.limit(0)):
        model = toxicity.train_on(rows, labels.select("doc_id", "toxic"))
        assert toxicity.keep_clean(rows, model).count() == 2
