"""Small document tables for the tests: invented words, near copies, and rows with nothing or odd things in them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that steps of the operators use themselves; a table may have them too.
CLASHING = ("key", "hub", "run", "digest", "size", "start", "label", "score", "spans", "kept", "block", "n_words", "place")
ODD_TEXTS = [None, "", " \t\n ", "word", "One two three", "ÀÉ İ straße 漢字 𝒳", "\x00 a\x0bb\x1fc\x85d e", "same same same same same same same", "x" * 3000]


def documents(spark: SparkSession, texts: list[str | None], first: int = 0, clashing: bool = True) -> DataFrame:
    """One row per text, with ids from ``first``, three sources (one NULL), and columns of clashing names."""
    rows = [(first + i, t, None if i % 5 == 0 else "en", [None, "a", "b"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"'clash' AS {name}" for name in CLASHING]) if clashing else docs


def prose(words: int, seed: int) -> str:
    """Invented text."""
    chance = random.Random(seed)
    return " ".join(chance.choice("bdfgklmnprstvz") + chance.choice("aeiou") + chance.choice("lmnrst") + chance.choice(["", "a", "en", "o"]) for _ in range(words))


def changed(text: str, share: float, seed: int) -> str:
    """``text`` with about ``share`` of its words replaced."""
    chance = random.Random(seed)
    return " ".join(f"new{chance.randrange(10**6)}" if chance.random() < share else w for w in text.split(" "))


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
