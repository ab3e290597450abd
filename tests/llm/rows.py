"""Small tables for the tests of corpus operators; all texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, n_words string, bundle string, score string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts(n: int = 60, seed: int = 3) -> list[tuple[int, str | None]]:
    """Random sentences, with copies, shared passages, a very long text, and empty and null ones."""
    rng = random.Random(seed)
    vocabulary = ["ab", "Cd", "ef,", "été", "日本", "x1", "the", "of", "and", "lorem"] + [f"w{k}" for k in range(300)]
    text = lambda k: " ".join(rng.choices(vocabulary, k=k))
    shared = [text(30), text(55)]
    texts = [text(rng.randint(1, 80)) for _ in range(n)]
    for k in range(0, n, 5):
        texts[k] = f"{text(7)}\n{rng.choice(shared)}  {text(9)}"
    texts[7], texts[8] = texts[6], texts[6].replace(" ", "\t ")
    texts[9] = texts[5] + " " + text(20_000)
    texts += [None, "", " \n\t ", "same " * 60, "same " * 45]
    return list(enumerate(texts))


def frame(spark, rows, partitions: int = 3):
    """The rows as documents with extra columns whose names operators use themselves."""
    full = [(i, t, "xx", "n", "b", None) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)
