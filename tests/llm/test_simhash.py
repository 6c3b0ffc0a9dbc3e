import random

import xxhash

from tests.llm.rows import table, texts
from tidemark.llm import simhash
from tidemark.llm.components import components


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 8)  # several shards, even of few documents
    rows = texts()
    bits = [fingerprint(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    root = groups(links, range(len(rows)))
    least = {}
    for i, r in root.items():
        least[r] = min(least.get(r, 1 << 60), rows[i][0])
    found = sorted(map(tuple, simhash.group_near(table(spark, rows)).collect()))
    assert found == sorted((rows[i][0], f"{bits[i]:016x}", least[root[i]]) for i in range(len(rows)))


def test_shards_and_trees_miss_no_link():
    import numpy as np

    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(900)]
    points = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1 for c in centres for _ in range(4)})
    own = np.array(points, np.uint64)
    expected = groups([(i, int(j)) for i in range(len(own)) for j in np.flatnonzero(simhash.distance(own, own[i]) <= 2)], range(len(own)))
    index, shard, home = simhash.route(own, simhash.grow(own[::7], 3), 2)
    links = []
    for s in set(shard.tolist()):
        at = index[shard == s]
        labels = simhash.linked(own[at], home[shard == s], 2)
        links += [(int(a), int(at[b])) for a, b in zip(at, labels)]
    assert sorted(index[home].tolist()) == [*range(len(own))]
    assert groups(links, range(len(own))) == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    random.Random(1).shuffle(links)
    root = groups(links, {n for x in links for n in x})
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, r) for n, r in root.items() if n != r)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_an_empty_table(spark):
    assert simhash.group_near(table(spark, [])).count() == 0
