"""Spelling variants against plain Python."""

import random
import re
from collections import Counter

import pytest

from tidewater.llm import spelling


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_length=7, ratio=10):
    uses = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    uses = {w: n for w, n in uses.items() if len(w) >= min_length and n >= 2}
    close = {w: sorted((v for v in uses if near(w, v)), key=lambda v: (-uses[v], v)) for w in uses}
    form = {w: v[0] if v and uses[v[0]] >= ratio * uses[w] else None for w, v in close.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(close[w]), form[w], uses.get(form[w]), root(w)) for w, n in uses.items()}


def made_up_texts():
    """Words with typing errors, runs of equal letters, words beyond ASCII and one of 3000 letters."""
    rng = random.Random(7)
    words = ["aaaaaaaa", "aaaaaaaaa", "aaaaaaabaaa", "Straße×÷x", "étéétéé", "long" * 750, "long" * 750 + "e"] + ["".join(rng.choices("abcé", k=rng.randint(6, 12))) for _ in range(60)]
    texts = [None, "", "12 é 7"]
    for w in words:
        for n in (300, 30, 3, 2):
            texts.append(f"{w}, " * rng.randint(1, n))
            at = rng.randrange(len(w))
            w = w[:at] + rng.choice(["", w[at] * 2, "b", "É"]) + w[at + 1 :]
    return texts


@pytest.mark.parametrize("crowded, rows", [(2048, 512), (3, 5)])
def test_spelling_variants(spark, tmp_path, monkeypatch, crowded, rows):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "SET_ROWS", rows)
    texts = made_up_texts()
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(df, str(tmp_path / "a")).collect()]
    want = expected(texts)
    assert len(got) == len(want) > 100 and set(got) == want


def test_no_words(spark, tmp_path):
    df = spark.createDataFrame([(None,), ("short",), ("",)], "text string")
    assert spelling.spelling_variants(df, str(tmp_path / "a")).collect() == []
    assert spelling.spelling_variants(df.where("false"), str(tmp_path / "b")).collect() == []
