"""Spelling variants against plain Python; all words are made up for the tests."""

import random

import pytest

from tickerlake.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [1024, 7])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "TILE_WORDS", block)
    rng = random.Random(3)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "straße" * 2, "strasse" * 2, "日本語日本語日本語", "日本語日本語日本", "x" * 300, "x" * 301}
    for _ in range(60):
        word = "".join(rng.choices("abéÿ", k=rng.randint(7, 12)))
        for _ in range(5):
            at = rng.randrange(len(word))
            words |= {word, word[:at] + word[at + 1:], word[:at] + rng.choice("abc") + word[at:], word[:at] + "q" + word[at + 1:]}
    counts = {w: 10 ** rng.randint(0, 4) + rng.randint(1, 3) for w in words}
    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame([*counts.items(), (None, 4), ("nocount", None)], "word string, n long")).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert {w: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for w, r in got.items()} == {
        w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in words}
    assert sum(f is not None for f in form.values()) > 50


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Elephant elephant ÉLÉPHANT éléphant shorty", "x elephant2elephants " + "word " * 9000 + "elephants", None, "", "lonelyword"]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"elephant": 3, "elephants": 2}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
