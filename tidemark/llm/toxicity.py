"""A convolutional text classifier for toxic documents.

Words are looked up in a table of hashed embeddings, by the whole word and by
its first letters. Filters of several widths slide over them, and of each filter
the strongest answer in the text counts.

Every labelled document takes part in training, and none leaves the executors. They are dealt into shares. In each
round every share goes on from the same weights, in numpy, and the weights that come of it are averaged. Scoring runs
over whole texts in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidemark.llm.columns import SLICE_BYTES, byte_view, slices

#: Rows of the embedding table, numbers in each, filters of each width, and the widths.
BUCKETS, SIZE, FILTERS, WIDTHS = 65_536, 8, 4, (1, 2, 3)
#: Bytes of a word's stems.
STEMS = (5, 7)
#: Labelled documents in one share of the training, and shares at most: beyond that they grow.
SHARE, SHARES = 4_000, 256
#: Rows of weights that are averaged together.
BLOCK = 4_096
#: Parts of one that logits are counted in to find the thresholds.
STEPS = 100
#: The score at which a document counts as toxic, in every language.
TOXIC = 0.7
#: Frequent words that tell languages apart. Thresholds differ by language as read from the text.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with this",
    "fr": "le les des et est une dans du qui pour",
    "de": "der die und den das ist nicht ein mit zu",
    "es": "el los las que del por una con su como",
}
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)
_BASE = 0x100000001B3


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    up, down = (np.full(n, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2 ** 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, in further columns, of their stems; and how many words each text has."""
    low = _LOWER[data]
    inside = np.concatenate([low > 0, [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _powers(1 << max(20, int(len(data) + 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(low * up[:len(data)], dtype=np.uint64)])

    def hashes(to: np.ndarray) -> np.ndarray:
        x = (sums[to] - sums[starts]) * down[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))

    stems = [hashes(np.minimum(ends, starts + n)) ^ np.uint64(n) for n in STEMS]
    return np.stack([hashes(ends), *stems], axis=1), np.diff(np.searchsorted(starts, offsets))


@lru_cache(maxsize=1)
def _function_words() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, i) for i, held in enumerate(FUNCTION_WORDS.values()) for w in held.split()]
    data = " ".join(w for w, _ in words).encode()
    hashes = read_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0][:, 0]
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in words])[order]


def languages(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The language whose function words each text has most of; the number of languages if it has none."""
    known, language = _function_words()
    at = np.minimum(np.searchsorted(known, words[:, 0]), len(known) - 1)
    hit = known[at] == words[:, 0]
    text = np.repeat(np.arange(len(counts)), counts)[hit]
    votes = np.zeros((len(counts), len(FUNCTION_WORDS)), np.int64)
    np.add.at(votes, (text, language[at[hit]]), 1)
    return np.where(votes.any(axis=1), votes.argmax(axis=1), len(FUNCTION_WORDS))


def read_many(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the embedding table that each word takes, word counts and languages
    of many texts, read a few at a time because that takes many times their memory."""
    cuts = [*np.unique(np.searchsorted(offsets[:-1], np.arange(0, len(data) + 1, SLICE_BYTES))), len(offsets) - 1]
    found = []
    for a, b in zip(cuts, cuts[1:]):
        words, counts = read_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        found.append(((words % BUCKETS).astype(np.uint16), counts, languages(words, counts)))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class Model:
    """Weights of the classifier, and the logit of each language's threshold."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = -3.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def tables(self) -> np.ndarray:
        """What each embedding adds to each filter at each of its places."""
        return np.concatenate([self.embeddings @ place for w in WIDTHS for place in self.filters[w]], axis=1)

    def answers(self, added: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each filter's answer at each word; beyond a text's end there is nothing."""
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(added))
        found, column = [], 0
        for width in WIDTHS:
            total = added[:, column:column + FILTERS].copy()
            for place in range(1, width):
                column += FILTERS
                total[:-place] += np.where((left > place)[:-place, None], added[place:, column:column + FILTERS], 0)
            column += FILTERS
            found.append(total)
        return np.concatenate(found, axis=1)

    def logits(self, ids: np.ndarray, counts: np.ndarray, tables: np.ndarray | None = None) -> np.ndarray:
        tables = self.tables() if tables is None else tables
        pooled = np.zeros((len(counts), len(self.output)), np.float32)
        if len(ids):
            answers = self.answers(sum(tables[rows] for rows in ids.T), counts)
            full = counts > 0
            pooled[full] = np.maximum(np.maximum.reduceat(answers, (np.cumsum(counts) - counts)[full]), 0)
        return pooled @ self.output + self.bias


def _packed(model: Model) -> np.ndarray:
    """All weights as rows of one table: the embeddings first, then the filters, the output and the bias."""
    rest = np.concatenate([*[model.filters[w].ravel() for w in WIDTHS], model.output, [model.bias]]).astype(np.float32)
    return np.concatenate([model.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _unpacked(weights: np.ndarray) -> Model:
    rest, filters = weights[BUCKETS:].ravel(), {}
    for w in WIDTHS:
        filters[w], rest = rest[:w * SIZE * FILTERS].reshape(w, SIZE, FILTERS).copy(), rest[w * SIZE * FILTERS:]
    n = FILTERS * len(WIDTHS)
    return Model(weights[:BUCKETS].copy(), filters, rest[:n].copy(), float(rest[n]))


def _start(met: np.ndarray, bad: np.ndarray, toxic: float, seed: int = 0) -> Model:
    """Embeddings whose first number says how much more often a bucket is met in toxic texts than by chance.

    ``met`` and ``bad`` count the texts and the toxic ones by kind of hash and bucket; ``toxic`` is the share of all."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    expected = met * toxic
    embeddings[:, 0] += np.tanh((bad - expected) / np.sqrt(expected + 1) / 8).sum(axis=0)
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0, 0] = 2 / w
    output = rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32)
    output[::FILTERS] = 1
    return Model(embeddings, filters, output)


class Trainer:
    """Fits a model's weights to batches of texts by Adam, and counts how often each embedding took part."""

    def __init__(self, model: Model, rate: float = 0.02):
        self.model, self.rate, self.step, self.texts = model, rate, 0, 0
        self.weights = [model.embeddings, *model.filters.values(), model.output]
        self.means, self.squares = ([np.zeros_like(x) for x in self.weights] for _ in range(2))
        self.met = np.zeros(BUCKETS, np.int64)

    def learn(self, ids: np.ndarray, counts: np.ndarray, toxic: np.ndarray, batch: int = 128) -> None:
        ends, full = np.cumsum(counts), np.flatnonzero(counts > 0)
        for texts in np.array_split(full, max(1, len(full) // batch)) if len(full) else []:
            self._learn(np.concatenate([ids[ends[t] - counts[t]:ends[t]] for t in texts]), counts[texts], toxic[texts])

    def _learn(self, some: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> None:
        model = self.model
        vectors = model.embeddings[some].sum(axis=1)
        added = np.concatenate([vectors @ place for w in WIDTHS for place in model.filters[w]], axis=1)
        answers = model.answers(added, counts)
        stops = np.cumsum(counts)
        best = np.stack([answers[b - n:b].argmax(axis=0) + b - n for b, n in zip(stops, counts)])
        pooled = np.maximum(np.take_along_axis(answers, best, axis=0), 0)
        error = (1 / (1 + np.exp(-(pooled @ model.output + model.bias))) - toxic).astype(np.float32) / len(counts)
        slopes = [np.zeros_like(x) for x in self.weights]
        slopes[-1] = pooled.T @ error
        back = error[:, None] * model.output * (pooled > 0)
        for i, width in enumerate(WIDTHS):
            columns = slice(i * FILTERS, (i + 1) * FILTERS)
            for place in range(width):
                at = best[:, columns] + place
                push = back[:, columns] * (at < stops[:, None])
                at = np.minimum(at, len(some) - 1)
                slopes[1 + i][place] = np.einsum("tfd,tf->df", vectors[at], push)
                to = push[..., None] * model.filters[width][place].T
                for kind in range(some.shape[1]):
                    np.add.at(slopes[0], some[at, kind], to)
                    np.add.at(self.met, some[at, kind], push != 0)
        self.step += 1
        self.texts += len(counts)
        model.bias -= self.rate * float(error.sum()) * 5
        for weight, slope, mean, square in zip(self.weights, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            weight -= self.rate * (mean / (1 - 0.9 ** self.step)) / (np.sqrt(square / (1 - 0.999 ** self.step)) + 1e-6)


def calibrate(steps: np.ndarray, language: np.ndarray, texts: np.ndarray, toxic: np.ndarray, least: int = 8) -> np.ndarray:
    """For each language the logit that parts toxic from clean texts with the best F1.

    Each row counts the texts and the toxic ones of a language whose logit lies in a step.
    A language with few toxic texts takes the threshold of all."""

    def best(own: np.ndarray) -> float:
        held, at = np.unique(-steps[own], return_inverse=True)
        right = np.cumsum(np.bincount(at, weights=toxic[own]))
        scores = 2 * right / (np.cumsum(np.bincount(at, weights=texts[own])) + max(1, right[-1]))
        cut = int(np.argmax(scores))
        above = -held[cut]
        return float(above + 1 - held[cut + 1]) / 2 / STEPS if cut + 1 < len(held) else float(above) / STEPS

    everywhere = best(np.ones(len(steps), bool)) if toxic.any() else 0.0
    found = np.full(len(FUNCTION_WORDS) + 1, everywhere)
    for i in range(len(found)):
        own = language == i
        if toxic[own].sum() >= least and toxic[own].sum() < texts[own].sum():
            found[i] = best(own)
    return found


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets, word counts, languages and labels of the texts, a part at a time."""
    for part in slices(batches, "body", 1_000_000):
        yield *read_many(*byte_view(part.column(0))), part.column(1).to_numpy(zero_copy_only=False) > 0


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and toxic ones, each bucket is met by each kind of hash. The last place counts all texts."""
    places = BUCKETS * (1 + len(STEMS)) + 1
    met, bad = np.zeros(places, np.int64), np.zeros(places, np.int64)
    for ids, counts, _, toxic in _read(batches):
        text = np.repeat(np.arange(len(counts)), counts)
        for kind, rows in enumerate(ids.T):
            seen = np.unique(text * BUCKETS + rows)
            place = seen % BUCKETS + kind * BUCKETS
            np.add.at(met, place, 1)
            np.add.at(bad, place, toxic[seen // BUCKETS])
        met[-1] += len(toxic)
        bad[-1] += toxic.sum()
    place = np.flatnonzero(met)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, met[place], bad[place])], names=["place", "met", "bad"])


def _average(parts: pa.Table) -> pa.Table:
    """One block of weights, averaged over the shares by how much each had to say about a row."""
    total, weight = np.zeros((BLOCK, SIZE)), np.zeros(BLOCK)
    for part in parts.sort_by("share").to_pylist():  # in one order, as sums of floats depend on it
        rows, much = np.frombuffer(part["rows"], np.int64), np.frombuffer(part["much"], np.int64)
        total[rows] += np.frombuffer(part["weights"], np.float32).reshape(-1, SIZE) * much[:, None]
        weight[rows] += much
    rows = np.flatnonzero(weight)
    return pa.table({"block": parts["block"][:1], "rows": [rows.tobytes()],
                     "weights": [(total[rows] / weight[rows, None]).astype(np.float32).tobytes()]})


def _round(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The weights after every share has learned from all its texts once."""

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(_unpacked(weights))
        for ids, counts, _, toxic in _read(batches):
            trainer.learn(ids, counts, toxic)
        found = _packed(trainer.model)
        much = np.concatenate([trainer.met, np.full(len(found) - BUCKETS, trainer.texts)])
        for block in range(0, len(found), BLOCK):
            own = np.flatnonzero(much[block:block + BLOCK])
            if len(own):
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "share": TaskContext.get().partitionId(), "rows": own.tobytes(),
                    "much": much[block + own].tobytes(), "weights": found[block + own].tobytes()}])

    learned = (rows.mapInArrow(learn, "block long, share long, rows binary, much binary, weights binary")
               .groupBy("block").applyInArrow(_average, "block long, rows binary, weights binary"))
    after = weights.copy()
    for part in learned.toArrow().to_pylist():  # as many numbers as the model has, whatever the shares
        after[part["block"] + np.frombuffer(part["rows"], np.int64)] = np.frombuffer(part["weights"], np.float32).reshape(-1, SIZE)
    return after


def _thresholds(rows: DataFrame, model: Model) -> np.ndarray:
    tables = model.tables().astype(np.float32)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, counts, language, toxic in _read(batches):
            steps = np.floor(np.clip(model.logits(ids, counts, tables), -100, 100) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (steps, language, toxic.astype(np.int64))],
                                             names=["step", "language", "toxic"])

    counted = (rows.mapInArrow(count, "step long, language long, toxic long").groupBy("step", "language")
               .agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).toArrow())
    return calibrate(*[counted[c].to_numpy() for c in ("step", "language", "texts", "toxic")])


def train_on(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
             rounds: int = 2) -> Model:
    """A model from all labelled documents: fitted to three quarters of them, with thresholds from the rest.

    Without both toxic and clean texts every document scores near zero."""
    known = labels.select(F.col(doc_id).alias("labelled"), F.col(toxic).alias("is_toxic")).where("labelled is not null and is_toxic is not null")
    shares = min(SHARES, known.count() // SHARE + 1)
    order = F.xxhash64("labelled")
    texts = docs.select(F.col(doc_id).alias("labelled"), F.coalesce(F.col(text), F.lit("")).alias("body")).where("labelled is not null")
    # Both sides are dealt into the shares before the join, so that each text moves once.
    rows = (texts.repartition(shares, "labelled").join(known.repartition(shares, "labelled").hint("merge"), "labelled")
            .sortWithinPartitions(order, "labelled", "is_toxic")
            .select("body", "is_toxic", (F.pmod(order, F.lit(4)) > 0).alias("fitted"))
            .persist(StorageLevel.DISK_ONLY))
    try:
        fitted = rows.where("fitted").select("body", "is_toxic")
        counted = (fitted.mapInArrow(_count_words, "place long, met long, bad long").groupBy("place")
                   .agg(F.sum("met").alias("met"), F.sum("bad").alias("bad")).toArrow())
        met, bad = np.zeros((2, BUCKETS * (1 + len(STEMS)) + 1), np.int64)
        met[counted["place"].to_numpy()], bad[counted["place"].to_numpy()] = counted["met"].to_numpy(), counted["bad"].to_numpy()
        if not 0 < bad[-1] < met[-1]:
            return Model(np.zeros((BUCKETS, SIZE), np.float32), {w: np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS},
                         np.zeros(FILTERS * len(WIDTHS), np.float32), bias=-9.0)
        weights = _packed(_start(met[:-1].reshape(-1, BUCKETS), bad[:-1].reshape(-1, BUCKETS), bad[-1] / met[-1]))
        for _ in range(rounds):
            weights = _round(fitted, weights)
        model = _unpacked(weights)
        model.thresholds = _thresholds(rows.where("not fitted").select("body", "is_toxic"), model)
        return model
    finally:
        rows.unpersist()


def _scorer(model: Model):
    """Scores a batch by its text column."""
    tables, shift = model.tables().astype(np.float32), np.log(TOXIC / (1 - TOXIC))

    def scores(column: pa.Array) -> np.ndarray:
        words, counts = read_words(*byte_view(column))
        logits = model.logits((words % BUCKETS).astype(np.int64), counts, tables) - model.thresholds[languages(words, counts)] + shift
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -500, 500)))

    return scores


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of each row, between 0 and 1; from TOXIC on a text counts as toxic.

    Only the text is read. Null and empty texts score by the model's bias.
    Rows with repeated or null ids are scored like others; other columns are ignored."""
    scores = _scorer(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1_000_000):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(part.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below TOXIC."""
    scores, place = _scorer(model), docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 1_000_000):
            yield part.filter(pa.array(scores(part.column(place)) < TOXIC))

    return docs.mapInArrow(run, docs.schema)
