"""Corpus operators against brute force on small made-up texts with nulls,
empty and long texts, repeated rows and clashing column names."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailstar.llm import bpe, decontamination, embeddings, licenses, repeats, similar_texts, suffix_tree, token_files, toxicity, urls
from retailstar.llm.bloom import BlockedBloom

WORDS = [f"w{i}" for i in range(300)]


def texts():
    """Made-up texts: chance words, exact and near copies, shared passages."""
    r = random.Random(5)
    passage = r.choices(WORDS, k=50)
    out = [r.choices(WORDS, k=r.randint(1, 120)) for _ in range(25)]
    out += [out[3], out[3], [*out[4][:-1], "new"], out[5] + passage, passage + out[6], ["a"] * 60, r.choices(WORDS, k=9000)]
    return [None, "", " \n\t ", "One", *("\n".join([" ".join(x[:7]), " ".join(x[7:])]) for x in out)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[10], (None, "One more", None, None)], "doc_id long, text string, row string, n long").cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def result(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_similar_texts(docs, rows):
    sets = []
    for _, text in rows:
        w = text.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 10 * len(a & b) >= 8 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    first = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            first[label[i]] = min(first.get(label[i], key), key)
    want = sorted(((key, len(sets[i]), first.get(label[i])) for i, (key, _) in enumerate(rows)), key=repr)
    assert result(similar_texts.link_similar_texts(docs)) == want


def test_repeats(docs, rows):
    count = Counter(tuple(w[i : i + 35]) for w in (t.split() for _, t in rows) for i in range(len(w) - 34))
    want = []
    for key, text in rows:
        w = text.split()
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert result(repeats.remove_repeats(docs)) == sorted(want, key=repr)


@pytest.mark.parametrize("window", [63, 130, 200])
def test_repeats_of_long_windows(spark, window):
    r = random.Random(7)
    shared = r.choices(WORDS, k=450)
    made = [r.choices(WORDS, k=30) + shared + ["end"], ["start", *shared[:333]], shared[100:] + r.choices(WORDS, k=50), r.choices(WORDS, k=500)]
    count = Counter(tuple(w[i : i + window]) for w in made for i in range(len(w) - window + 1))
    want = []
    for key, w in enumerate(made):
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        want.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string")
    assert result(repeats.remove_repeats(docs, window=window)) == want


def test_contamination_by_items_without_id(spark):
    docs = spark.createDataFrame([(1, "say one more word"), (2, "none")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one more"), (7, "word")], "item_id long, text string")
    assert result(decontamination.find_contamination(docs, items)) == [(1, 4, 3, ["7"]), (2, 1, 0, [])]


def test_contamination(spark, docs, rows):
    items = [(1, " ".join(texts()[8].split()[:20])), (2, "ONE"), (3, None), (4, "?!"), (5, "one more")]
    found = result(decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    windows = defaultdict(set)
    for item, text in items:
        w = (text or "").lower().replace("?!", "").split()
        for i in range(max(0, len(w) - 12) or bool(w)):
            windows[tuple(w[i : i + 13])].add(str(item))
    want = []
    for key, text in rows:
        w = text.lower().split()
        hits = [(i, n) for n in {len(x) for x in windows} for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows]
        named = sorted({x for i, n in hits for x in windows[tuple(w[i : i + n])]})
        want.append((key, len(w), len({j for i, n in hits for j in range(i, i + n)}), named))
    assert found == sorted(want, key=repr)


def test_tokens(spark, docs, rows, scratch):
    path = bpe.default_tokenizer()
    plain = Tokenizer.from_file(path)
    odd = ["a\xa0 b", "x\x1c\x1d y", "tab\t\t\tend  ", "<|endoftext|> it's", "漢字 \u2003é" * 90]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    every = [*rows, *((900 + i, t) for i, t in enumerate(odd))]
    want = sorted(((k, plain.encode(t, add_special_tokens=False).ids, t) for k, t in every), key=repr)
    assert result(bpe.encode_documents(more, path)) == want
    for bits in (False, True):
        token_files.write_tokens(more, f"{scratch}/{bits}", path, end_id=7, segment=500, bits=bits)
        read = token_files.read_tokens(spark, f"{scratch}/{bits}", bits=bits).collect()
        ids = {r.start: (r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in read}
        assert sorted(ids.values(), key=repr) == sorted(((k, [*x, 7]) for k, x, _ in want), key=repr)
        ends = [start + len(x) for start, (_, x) in sorted(ids.items())]
        assert sorted(ids) == [0, *ends[:-1]]
        keys = [k for _, (k, _) in sorted(ids.items())]
        assert keys == sorted(keys, key=lambda k: -1 if k is None else k)


def test_token_ids_of_words_and_marks():
    """Made-up strings of letters, marks and blanks in any order."""
    own, draw = bpe.Codec(bpe.default_tokenizer()), random.Random(3)
    signs = "aAzéßǅɏ× ÷ \n\t.,'’!?-_`[]{}~^@\\/:;01ʼ日\u0301<|>"
    made = ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(5000)]
    made += ["it's they'll 'd x's' we're''s", "a<|endoftext|>b <|endoftext|>", "don't. 's"]
    want = [own.tokenizer.encode(text, add_special_tokens=False).ids for text in made]
    for encode in (own.encode, own.encode_by_chunks):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(made)] == want


def test_a_key_filter_is_collected_in_little_memory(spark):
    keys = spark.range(150_000).select(F.xxhash64("id").alias("key"))
    BlockedBloom(keys.limit(10), "key")
    tracemalloc.start()
    known = BlockedBloom(keys, "key", bits_per_key=512)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert known.has(np.array([row.key for row in keys.limit(1000).collect()])).all()
    assert peak < 3 * known.table.nbytes


def test_language_model(docs, rows):
    model = suffix_tree.fit(docs)
    count = Counter(w for _, t in rows for w in [*t.lower().split(), "\n"])
    total, kinds = sum(count.values()), len(count)
    want = sorted(((k, len(t.split()) + 1, sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in [*t.lower().split(), "\n"])) for k, t in rows), key=repr)
    got = result(suffix_tree.score_texts(docs, model))
    assert [r[:3] for r in got] == [(k, n, n) for k, n, _ in want]
    assert [r[3] for r in got] == pytest.approx([s for _, _, s in want])
    assert sum(r[4] for r in got) > sum(r[3] for r in got)


def test_language_model_contexts(spark):
    """Contexts of a few occurrences count in a corpus of any size."""
    r = random.Random(2)
    made = [" ".join(r.choices(WORDS, k=400)) for _ in range(200)] + ["left right turn"] * 3 + ["left wing turn", "right turn"]
    count = Counter()
    for text in made:
        w = [*text.split(), "\n"]
        count.update(tuple(w[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(w) - n + 1))
    total, kinds = (f(n for run, n in count.items() if len(run) == 1) for f in (sum, lambda x: len(list(x))))
    lower = {run: (n + 1) / (total + kinds + 1) for run, n in count.items() if len(run) == 1}
    known, rest, dropped = dict(lower), {}, set()
    for length in (2, 3, 4):
        after = defaultdict(dict)
        for run, n in count.items():
            if len(run) == length and n > 2 and run[:-1] in lower and run[1:] in lower:
                after[run[:-1]][run] = n
        grown = {}
        for context, steps in after.items():
            size, weight = count[context], len(steps) + 1
            left, expected = size - sum(steps.values()), sum(lower[run[1:]] for run in steps)
            less = left * math.log(left / size / (1 - expected)) if left else 0
            if sum((n - 1) * math.log(n / size / lower[run[1:]]) for run, n in steps.items()) + less < 8:
                dropped.add(context)
                continue
            rest[context] = (weight + size - sum(steps.values())) / (size + weight)
            grown |= {run: n / (size + weight) + rest[context] * lower[run[1:]] for run, n in steps.items()}
        lower = grown
        known |= grown
    assert ("left",) in rest and len(dropped) > 10  # a telling context and chance meetings

    def odds(context, word):
        if (*context, word) in known:
            return known[(*context, word)]
        return rest.get(context, 1) * odds(context[1:], word)

    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    tried = docs.where("doc_id % 50 = 0 or doc_id >= 200")
    for share in (1e-6, 1e-3):
        got = {x.doc_id: x for x in suffix_tree.score_texts(tried, suffix_tree.fit(docs, frequent_share=share)).collect()}
        for i, x in got.items():
            w = [*made[i].split(), "\n"]
            assert x.score == pytest.approx(sum(math.log10(odds(tuple(w[max(0, k - 3) : k]), w[k])) for k in range(len(w))))
        assert got[200].score > got[200].base_score + 3


def test_toxicity(spark):
    r = random.Random(1)
    made = [(i, " ".join(r.choices(WORDS, k=80) + ["nasty", "vile"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*made, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scored = {x.doc_id: x for x in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i].score >= 0.5) == bool(label) for i, _, label in made)
    assert [(p.start, p.end) for p in scored[396].passages] == [(80, 82)]
    assert scored[900].score < 0.5 and scored[900].passages == scored[901].passages == []


def test_urls(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", None, "allow"), (None, "/", "block")]
    cases = {"http://a.B.ORG/xy?q": ("a.b.org", "/xy", "b.org/x", "block"), "s://b.org": ("b.org", "", "b.org", "allow"),
             "http://bb.org/x#y": ("bb.org", "/x", "org/", "allow"), "b.org/x": ("", "", None, "other"), None: ("", "", None, "other")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    judged = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="other")
    assert result(judged) == sorted([(i, *v) for i, v in enumerate(cases.values())] * 2, key=repr)


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 16))
    near = [(b + rng.standard_normal(16) * 0.05).tolist() for b in base for _ in range(12)]
    made = [*near, near[0], [0.0] * 16, None, [], [math.nan] * 16, [1.0, None], [2.0, 1.0], [4.0, 2.0]]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(list(enumerate(made)), "vec_id long, embedding array<double>"), block=5)
    vectors = np.array(made[:73])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    linked = vectors @ vectors.T >= 0.95
    want = [(i, int(linked[i].sum()) - 1, int(np.flatnonzero(linked[i])[0])) for i in range(73)]
    assert result(got) == sorted([*want, *((i, 0, i) for i in range(73, 78)), (78, 1, 78), (79, 1, 78)], key=repr)


def test_licenses(spark):
    made = ["intro text\nLicensed under the Apache license, version 2.0\nmore", "Released under the MIT License. " * 3, "Released under the MIT License.\n\nReleased under the MIT License!", None, ""]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert [(r[0], r[1]) for r in result(found)] == [(0, "Apache-2.0"), (1, "MIT"), (2, "MIT")]


def test_licenses_within_lines(spark):
    """Notices that share their line, wrap or lie within longer text; all texts are made up."""
    r = random.Random(4)
    filler = " ".join(r.choices(WORDS, k=300))
    long = " ".join(f"t{i}" for i in range(40)) + "\n\n" + " ".join(f"u{i}" for i in range(40))
    notices = {**licenses.NOTICES, "Long": long}
    made = ["Copyright 2020 Jane Doe. Released under the MIT License.", f"{filler} Released under the\nMIT License. {filler}", f"{filler}\n\n{long}\n\n{filler} {long}",
            f"{filler} This work is licensed under the GNU General Public License, version 3. Under the {filler}", filler]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), notices)
    assert result(found) == [(0, "MIT", 1.0, 1), (1, "MIT", 1.0, 1), (2, "Long", 1.0, 2), (3, "GPL-3.0", 1.0, 1)]


def test_license_texts(spark):
    """Each full text and file header is found as itself, also within a made-up document."""
    texts = licenses.usual_notices()
    filler = " ".join(random.Random(6).choices(WORDS, k=100))
    made = [text if i % 2 else f"{filler} {' '.join(text.split())} {filler}" for i, (_, text) in enumerate(texts)]
    made += ["MIT License\n\nCopyright (c) 2020 Jane Doe\n\n" + (licenses.TEXTS / "MIT.txt").read_text(),
             "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
             "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert sorted(tuple(r[:2]) for r in found.collect()) == list(enumerate([*(name for name, _ in texts), "MIT", "GPL-3.0"]))


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = bpe.default_tokenizer()
    token_files.write_tokens(none, f"{scratch}/none", path)
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    bench = spark.createDataFrame([], "item_id long, text string")
    for frame in (similar_texts.link_similar_texts(none), repeats.remove_repeats(none), decontamination.find_contamination(none, bench),
                  bpe.encode_documents(none, path), token_files.read_tokens(spark, f"{scratch}/none"), licenses.scan_licenses(none),
                  toxicity.score_toxicity(none, model), suffix_tree.score_texts(none, suffix_tree.fit(none))):
        assert frame.collect() == []
