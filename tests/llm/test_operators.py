"""Each corpus operator on small rows against a plain Python version; all texts are made up for the tests."""

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import fingerprints, licenses, line_templates, mixing, near_duplicates, packing, personal_data, quality, sharding, token_counts
from tickerlake.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node int, _id int, place string, size int"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklm", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 100)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (20, 50, 80)]
    texts = [None, "", " \n\t ", "one", "two words", "One", " ".join(base), " ".join(base), *near,
             *(" ".join(words(s, 60)) + "\nline two " + str(s) for s in range(2, 30)), "x" * 50_000, "naïve ☃ 日本 " * 40]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, 1, 2, "p", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", "en", "s0", 1, 1, 1, "", 1)], SCHEMA)


def test_near_duplicates_equal_brute_force(docs):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for row in docs.where("doc_id IS NOT NULL").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").translate(lower))
        sets[row["doc_id"]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items() if i is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items() if i is not None)


def test_near_copies_around_the_limit_equal_brute_force(spark):
    """Copies with up to nine changed words: some are linked to the rest, others just miss the limit."""
    base, rng, texts = words(1, 120), random.Random(4), []
    for i in range(150):
        made = list(base)
        for at in rng.sample(range(120), i % 10):
            made[at] = rng.choice(["changed", "other", f"own{i}"])
        texts.append(" ".join(made))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    group = list(range(150))
    for a, b in itertools.combinations(range(150), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))
    assert 10 < len(set(group)) < 140


def test_sketch_fills_every_coordinate_and_estimates_similarity():
    draws = np.random.default_rng(3).integers(0, 1 << 63, 1500, dtype=np.uint64)
    for n in (1, 2, 40, 1000):
        assert (near_duplicates.sketch(draws[:n]) != np.iinfo(np.uint64).max).all()
    same = (near_duplicates.sketch(draws[:1000]) == near_duplicates.sketch(draws[200:1200])).mean()
    assert abs(same - 800 / 1200) < 0.15


def test_personal_data_rules(spark):
    texts = ["write to a.b@mail.example.com, or call +1 (555) 010-9999", "host 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111",
             "card 4111 1111 1111 1112", None, "", "é@x ☃ q@w.io"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")  # repeated rows get the same offsets
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"] or []]
           for r in personal_data.find_personal_data(docs).select("row.doc_id", "base").collect()}
    assert got == {0: [("email", 9, 29), ("phone", 39, 56)], 1: [("ip", 5, 15)], 2: [("card", 5, 24)], 3: [], 4: [], 5: [], 6: [("email", 6, 12)]}


def test_rare_private_data_is_found_among_many_dates(spark):
    """All numbers and keys are made up for the test."""
    private = {"reach us at (555) 010-9999 today": "(555) 010-9999", "ssn 000-12-3456": "000-12-3456", "account number: 0012345678": "0012345678",
               "api_key=a1b2c3d4e5f6g7h8": "a1b2c3d4e5f6g7h8", "secret_key = 'q9w8e7r6t5y4u3'": "q9w8e7r6t5y4u3"}
    rows = list(enumerate([*private, *(f"on 2020-{i % 12 + 1:02}-{i % 28 + 1:02} 10:00 and 2021-01-{i % 28 + 1:02}" for i in range(25_000))]))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("spans IS NOT NULL").collect()
    got = {r["row"]["text"]: [r["row"]["text"][s["start"]:s["end"]] for s in r["spans"]] for r in found}
    assert got == {text: [span] for text, span in private.items()}


def test_trees_for_private_data_learn_from_every_proposal(spark, monkeypatch):
    """All numbers are made up for the test."""
    learnt = []

    class Counting(personal_data.GBTClassifier):
        def fit(self, rows):
            learnt.append(rows.agg(F.sum("weight") if "weight" in rows.columns else F.count("*")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    rows = [(i, f"tel 0{i:09}" if i % 2 else f"on 2020-{i % 12 + 1:02}-{i % 28 + 1:02}") for i in range(40_000)]
    personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(learnt) == 1 and abs(learnt[0] - 30_000) < 600  # a quarter is held out


def test_token_counts_follow_the_best_segmentation():
    pieces = [("▁", -2.0), ("a", -3.0), ("b", -3.0), ("ab", -4.0), ("▁ab", -6.0), ("abb", -7.0), ("bb", -4.5)]
    counter = token_counts.PieceCounter(pieces)

    def best(text):
        found = {0: (0.0, 0)}
        for end in range(1, len(text) + 1):
            ways = [(found[end - len(p)][0] + s, len(p), found[end - len(p)][1] + 1) for p, s in pieces if text[:end].endswith(p)]
            found[end] = max(ways)[::2]
        return found[len(text)][1]

    for text in ("ab", "abb", "a bb abba", "bbbb", "  ab"):
        assert counter.count(text) == best("▁" + text.replace(" ", "▁"))
    assert counter.count("") == 0 and counter.count("é") == 3


def test_token_counts_of_odd_rows(docs):
    pieces = [("▁", -2.0), ("a", -3.0), ("b", -3.0), ("o", -3.5), ("▁one", -4.0)]
    counter, twice = token_counts.PieceCounter(pieces), docs.union(docs)
    got = sorted((repr(r["doc_id"]), r["n_tokens"]) for r in token_counts.count_tokens(twice, pieces).collect())
    assert got == sorted((repr(r["doc_id"]), counter.count(r["text"] or "")) for r in twice.collect())
    assert token_counts.count_tokens(docs.limit(0), pieces).count() == 0


def test_anchors_tell_where_long_texts_match(spark):
    shared, a, b = words(906, 300), words(907, 9000), words(908, 9000)
    docs = spark.createDataFrame([(0, " ".join(a[:4000] + shared + a[4000:])), (1, " ".join(b[:700] + shared + b[700:]))], "doc_id long, text string")
    found = {i: {r["anchor"]: r["word"] for r in fingerprints.anchor_rows(docs).where(F.col("doc_id") == i).collect()} for i in (0, 1)}
    both = [(found[0][h], found[1][h]) for h in found[0].keys() & found[1].keys()]
    assert len(both) > 100 and {x - y for x, y in both} == {3300} and min(both)[0] < 4010 and max(both)[0] > 4285


def test_quality_finds_recurring_lines_but_not_copies(spark):
    banner = " ".join(words(99, 40))
    rows = [(i, banner + "\n" + " ".join(words(100 + i, 15)), "h") for i in range(20)]
    rows += [(i, " ".join(words(7, 60)) + "\n" + " ".join(words(8, 20)), "h") for i in range(20, 60)]
    rows += [(60, None, None), (61, "a b c " * 40, "h"), (62, " ".join(words(5, 70)), None)]
    got = {r["doc_id"]: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i]["kept"] for i in range(20)) and all(got[i]["kept"] for i in range(20, 60))
    assert got[60]["base_failed"] and got[61]["n_repeat_words"] == 120 and got[62]["kept"]


def test_quality_takes_common_lines_of_the_host_out_of_the_text(spark):
    menu, own = " ".join(words(905, 20)), [" ".join(words(i, 70)) for i in range(6)]
    docs = spark.createDataFrame([(i, f"\n{t}\n{menu}\n\nend {t[:9]}", "h") for i, t in enumerate(own)] + [(6, f"{own[0]}\n{menu}", "other")],
                                 "doc_id long, text string, source string")
    want = {i: f"\n{t}\n\nend {t[:9]}" for i, t in enumerate(own)} | {6: f"{own[0]}\n{menu}"}
    assert {r["doc_id"]: r["text"] for r in quality.quality_verdicts(docs).where("kept").collect()} == want
    assert {r["doc_id"]: r["text"] for r in corpus_pipeline.quality_rules(spark, docs, "").collect()} == want


def test_recurring_templates_are_dropped(spark):
    rows = [(i, f"{' '.join(words(i, 9))}\nPage {i} of 99 printed on day {i * 7}\n{' '.join(words(500 + i, 8))}") for i in range(30)]
    rows += [(30, None), (31, ""), (32, "only line")]
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text", "n_dropped").collect()}
    assert all(got[i]["text"] == "\n".join(rows[i][1].split("\n")[::2]) for i in range(30))
    assert got[30]["text"] is None and got[31]["text"] == "" and got[32]["n_dropped"] == 0


def left_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).select("row.doc_id", "text").collect()}


def test_a_passage_in_a_few_documents_is_dropped_in_any_corpus(spark):
    passage, own = " ".join(words(900, 60)), [" ".join(words(i, 30)) for i in range(600)]
    own[50:60] = [f"they want to {w}" for w in words(901, 10)]  # short sentences that begin alike stay
    for size in (60, 600):
        texts = [f"{t}\n{passage}\n{' '.join(words(1000 + i, 9))}" if i < 5 else t for i, t in enumerate(own[:size])]
        assert left_texts(spark, texts) == {i: t.replace(f"\n{passage}", "") for i, t in enumerate(texts)}


def test_blocks_of_lines_are_dropped_and_copied_documents_stay(spark):
    lines = lambda seed, n: [" ".join(words(seed * 50 + k, 12)) for k in range(n)]
    block = lines(900, 10)
    texts = ["\n".join(lines(i, 3) + block) for i in range(40)]
    copied = lines(901, 20)
    near = ["\n".join([*copied[:i], copied[i] + " changed", *copied[i + 1:]]) for i in range(20)]
    got = left_texts(spark, texts + near + ["\n".join(copied)] * 9)
    assert all(got[i] == "\n".join(lines(i, 3)) for i in range(40))
    assert all(got[40 + i] == t for i, t in enumerate(near)) and got[68] == "\n".join(copied)


def test_long_notices_with_another_name_are_dropped(spark):
    notice, names = words(902, 80), words(903, 30)
    own = [" ".join(words(i, 40)) for i in range(30)]
    texts = [f"{t}\n{' '.join([*notice[:40], name, *notice[40:]])}" for t, name in zip(own, names)]
    copied = words(904, 90)
    near = [" ".join([*copied[:20 + i], names[i], *copied[21 + i:]]) for i in range(30)]
    assert left_texts(spark, texts + near) == dict(enumerate(own + near))


def test_a_leaf_with_several_templates_loses_all_of_them(spark):
    """Notices of equal length whose first three words agree."""
    names, start = words(910, 60), words(911, 3)
    notices = [[*start, *words(912 + k, 9)] for k in range(3)]
    own = [" ".join(words(i, 20)) for i in range(60)]
    for many in (1, 2, 3):
        texts = []
        for i, text in enumerate(own):
            notice = notices[i % many]
            texts.append(f"{text}\n{' '.join([*notice[:6], names[i], *notice[7:]])}")
        assert left_texts(spark, texts) == dict(enumerate(own))


def test_fingerprints_of_equal_texts_are_equal(docs):
    made = {r["doc_id"]: r for r in fingerprints.with_fingerprint(docs, "text", "f").withColumn("g", F.col("f")).select(
        "doc_id", "f", fingerprints.likeness("f", "g").alias("same"), fingerprints.as_text("f").alias("text")).collect()}
    assert made[6]["f"] == made[7]["f"] != made[8]["f"] and all(r["same"] == 1.0 for r in made.values())
    assert len(made[6]["text"]) == 16 * len(made[6]["f"]) and made[0]["f"] == made[1]["f"]


def test_hilbert_curve_and_shards(docs):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = sharding.hilbert_index(cells, bits=3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    rows = sharding.hilbert_order(docs, shards=5).groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot")).collect()
    assert max(r["n"] for r in rows) - min(r["n"] for r in rows) <= 1 and all(r[2] == 0 and r[3] == r["n"] - 1 for r in rows)


def test_bucket_widths_are_optimal():
    tops, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([5, 1, 7, 2, 9, 1])
    cost = lambda widths: sum(c * min(w for w in widths if w >= t) for t, c in zip(tops, counts))
    best = min(cost((*cut, 30)) for cut in itertools.combinations(tops[:-1], 2))
    assert cost(packing.bucket_widths(tops, counts, 3)) == best


def test_batches_hold_every_row_within_budget(docs):
    packed = packing.pack(docs, buckets=3, batch_tokens=400)
    rows = packed.groupBy("padded_length", "batch").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
    assert sum(r["n"] for r in rows) == docs.count()
    assert all(r["longest"] <= r["padded_length"] and (r["n"] == 1 or r["n"] * max(1, r["padded_length"]) <= 400) for r in rows)


def test_license_notices():
    templates = {n: re.findall("[a-z0-9]+", t.lower()) for n, t in licenses.NOTICES.items()}
    text = "The start. Licensed under CC BY-NC 4.0. More.\nReleased under the\nMIT  License. Released under the MIT License."
    assert [f[0] for f in licenses.find_notices(text, templates)] == ["CC-BY-NC-4.0", "MIT", "MIT"]
    assert licenses.find_notices("the version of the work under a license", templates) == []


def test_license_notice_with_its_rarest_word_changed():
    templates = {"GPL-3.0": re.findall("[a-z0-9]+", licenses.NOTICES["GPL-3.0"].lower())}
    notice = "This program is licensed under the GNU General Public License, version 3"
    for text in (notice, f"{' '.join(words(1, 300))} work {' '.join(words(2, 300))}. {notice}. {' '.join(words(3, 50))}"):
        (found,) = licenses.find_notices(text, templates)
        assert text[found[1]:found[2]] == notice and found[3] == 11 / 12


def test_full_license_texts_and_headers_are_found(spark):
    stored = licenses.stored_texts()
    names = sorted(stored)
    texts = [f"{' '.join(words(i, 30))}\nCopyright 2020 Some Author\n{stored[n]}\n{' '.join(words(99, 30))}" for i, n in enumerate(names)]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {names[r["doc_id"]]: [n["license"] for n in r["notices"]] for r in got} == {n: [n.split()[0]] for n in names}
    assert {"MIT text", "BSD-2-Clause text", "BSD-3-Clause text", "ISC text", "MPL-2.0 text", "LGPL-3.0 header", "AGPL-3.0 header"} <= set(names)


def test_license_words_in_another_order_are_no_notice_and_take_little_time():
    templates = {n: re.findall("[a-z0-9]+", t.lower()) for n, t in licenses.stored_texts().items()}
    name = max(templates, key=lambda n: len(templates[n]))
    mixed, half = list(templates[name]), len(templates[name]) // 2
    random.Random(8).shuffle(mixed)
    began = time.process_time()
    assert licenses.find_notices(" ".join(mixed), templates) == []
    assert licenses.find_notices(" ".join(templates[name][half:] + templates[name][:half]), {name: templates[name]}) == []
    assert time.process_time() - began < 5
    (found,) = licenses.find_notices(" ".join(mixed + templates[name]), {name: templates[name]})
    assert found[3] == 1.0 and found[1] == len(" ".join(mixed)) + 1


def test_sorted_rows_keep_every_column_and_repeated_rows(docs):
    twice = docs.union(docs)
    want = sorted(map(repr, twice.collect()))
    shards, packed = sharding.hilbert_order(twice, shards=5), packing.pack(twice, buckets=3, batch_tokens=400)
    for made, group in ((shards, ["shard"]), (packed, ["padded_length", "batch"])):
        assert sorted(map(repr, made.select("row.*").collect())) == want
        slots = made.groupBy(*group).agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
        assert all(r["n"] == r["slots"] == r["last"] + 1 for r in slots)


def test_cells_hold_similar_numbers_of_rows(spark):
    """One length holds half of the rows, so its cell begins where the rows before it end."""
    values = spark.createDataFrame([(i, 1000 if i == 40 else 10) for i in range(100)], "length int, count long")
    cells = {r["length"]: r["length_cell"] for r in sharding._cells(Workspace(spark, "cells"), values, "length").collect()}
    assert cells == {i: (10 * i + (990 if i > 40 else 0)) * 32 // 1990 for i in range(100)}


def test_mix_meets_targets(docs, spark):
    rows = [(i, " ".join(words(i, 1 + i % 40)), "abcd"[min(3, i % 9)]) for i in range(400)]
    plan = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=4)
    for r in plan.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 0.01 * r["target"] and r["most"] <= 3
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.targets([10, 10, 100], [1, 2, 3]) == pytest.approx([22.5, 30, 67.5])  # 90 shared 1 to 3


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (near_duplicates.near_duplicates, personal_data.find_personal_data, fingerprints.anchor_rows, quality.quality_verdicts,
                line_templates.drop_recurring_lines, sharding.hilbert_order, packing.pack, licenses.scan_licenses, mixing.mix_sources):
        assert job(none).count() == 0


def test_odd_rows_pass_every_operator(docs):
    for job in (personal_data.find_personal_data, quality.quality_verdicts, line_templates.drop_recurring_lines, licenses.scan_licenses):
        assert job(docs.union(docs)).count() == 2 * docs.count()
