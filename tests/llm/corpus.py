"""A small corpus made up for the tests: prose of random words, copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"
SPACE = re.compile("[\x20\x09-\x0d]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    shared = prose(rng, 30)
    base = [prose(rng, rng.randint(20, 120)) for _ in range(25)]
    near = [" ".join(w if rng.random() > p else "changed" for w in base[0].split()) for p in (0.02, 0.03, 0.05, 0.08, 0.1, 0.15) * 3]
    return [
        *base,
        *near,
        *[f"{prose(rng, 12)}\n{shared}\n{prose(rng, 15)}" for _ in range(6)],
        *[base[1]] * 4,
        base[2].upper(),
        None,
        "",
        " \t\n ",
        "one",
        "one",
        "a b",
        "x " * 60,
        "no space " + "é" * 3000,
        "12" * 4000,
        prose(rng, 9000),
        "tab\tand\x0bother\x0cwhite\rspace " * 3,
        "### $$$ || a b c d e f g h i j k\nline\nline\nline",
    ]


def documents(spark, rows: list[str | None] | None = None):
    """The texts with ids from 3 up and further columns, two of which have names that operators use themselves."""
    rows = texts() if rows is None else rows
    sources = ["web", "web", "web", "books", None]
    data = [(i + 3, t, "en", sources[i % 5], len(t or ""), 0.5, "other") for i, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)
