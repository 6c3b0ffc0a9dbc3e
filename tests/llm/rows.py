"""Small documents that tests build, odd ones among them. All text is made up."""

import random

SYLLABLES = ["ar", "tol", "min", "ve", "sha", "ru", "ék", "po", "lin", "da", "qu", "ost"]
SCHEMA = "doc_id long, text string, lang string, count long, digest string, bits string, rank long, part long, fingerprint long"


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def prose(rng: random.Random, words: int) -> str:
    return "".join(word(rng) + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for _ in range(words))


def texts(seed: int = 7) -> list[tuple[int | None, str | None]]:
    """Ids and texts: prose, exact and near copies, repeated passages, nulls, empty and odd texts."""
    rng = random.Random(seed)
    rows = [(i, prose(rng, rng.randint(1, 120))) for i in range(0, 60)]
    passage = prose(rng, 40)
    rows += [(100 + i, prose(rng, 10) + passage + prose(rng, 10)) for i in range(6)]
    rows += [(120 + i, rows[i][1]) for i in range(5)]
    rows += [(130 + i, rows[20 + i][1].replace(" ", "  ", 1) + "\n") for i in range(5)]
    rows += [(140 + i, rows[30][1] + " " + word(rng)) for i in range(5)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "x"), (204, "ABC abc"), (205, "🙂 日本語\x0b\x0cé"),
             (206, prose(rng, 4000)), (207, "a" * 3000), (208, "<s> <|endoftext|> '''"), (209, None), (203, "x")]
    rng.shuffle(rows)
    return rows


def table(spark, rows):
    """The rows with more columns, whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", 1, "d", "b", 2, 3, 4) for i, t in rows], SCHEMA)
