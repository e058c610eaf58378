"""Small documents made up for the tests, with odd rows, and plain-Python helpers."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, spans int"


def words(text):
    return WORD.findall(text or "")


def documents(spark, texts, **extra):
    """A table of documents; two columns clash with names that operators use."""
    rows = [(i, t, "en", (None, "a", "b", "é")[i % 4], len(t or ""), "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def saved(df, folder, name="documents"):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def made_up_texts(seed=1, n=60, vocabulary=40, longest=120):
    """Random word soup with copies, near copies, shared passages, odd white space and odd rows."""
    rng = random.Random(seed)
    vocab = ["the", "of", "é", "Straße", "日本", "x|y", "#", "A"] + [f"w{i}" for i in range(vocabulary)]

    def soup(k):
        return "".join(rng.choice(vocab) + rng.choice([" ", " ", " ", "\n", "  ", "\t", "  "])
                       for _ in range(k))

    shared = soup(45)
    texts = [soup(rng.randint(0, longest)) for _ in range(n)]
    for _ in range(n // 3):
        base = rng.choice(texts)
        kind = rng.randrange(3)
        if kind == 0:
            texts.append(base)
        elif kind == 1:
            parts = base.split(" ")
            parts[rng.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
        else:
            texts.append(soup(rng.randint(0, 30)) + shared + soup(rng.randint(0, 30)))
    return [None, "", " \n ", "one", *texts, "same " * 300, "ab" * 900, None, ""]
