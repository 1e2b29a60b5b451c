"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tributary.llm.components import connected_components
from tributary.llm.embedding_join import near_vectors
from tributary.llm.jaccard_join import near_duplicates


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text, n=5):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    owners = {}
    for i, s in sets.items():
        for g in s:
            owners.setdefault(g, []).append(i)
    pairs = {p for o in owners.values() for p in itertools.combinations(o, 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in smallest_reachable(texts, links).items()}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()}


def test_documents_equal_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(docs) == brute_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_edits_around_the_threshold_equal_all_pairs(spark):
    draw = random.Random(5)  # made-up texts: one passage with more and more words changed, and a shared notice
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(draw.randrange(9)):
            words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
        texts[i] = " ".join(words[: draw.choice([120, 120, 100, 60])])
    notice = "this notice stands below every single text of the whole collection"
    texts |= {i: f"{notice} {draw.randrange(9)} {draw.randrange(3)}" for i in range(200, 260)}
    texts |= {300: None, 301: "", 302: " \n", 303: "One two", 304: "one TWO", 305: "one two three", 306: "É a b c d", 307: "é a b c d"}
    assert found(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)) == brute_force(texts)


def test_texts_on_one_template_equal_all_pairs(spark):
    draw = random.Random(8)  # made-up texts: one long template with endings of many lengths, so that few link
    template = " ".join(f"t{i}" for i in range(100))
    texts = {i: template + "".join(f" own{i}x{k}" for k in range(draw.randrange(0, 40))) for i in range(250)}
    texts |= {i: " ".join(template.split()[: draw.randrange(60, 100)]) + f" end{i}" for i in range(300, 360)}
    assert found(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)) == brute_force(texts)


def test_many_copies_clashing_columns_and_missing_ids(spark):
    rows = [(i, "the same ten words again and again in this text", i, "x") for i in range(500, 0, -1)] + [(None, "the same ten words again and again in this text", 0, "x"), (7000, None, 0, None)] * 2
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, set_id int, component string")).collect()
    assert len(out) == 504
    assert {r.component_id for r in out} == {1, 7000}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def vectors_by_hand(rows, least):
    good = [(i, np.array(v, float), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = []
    for (i, a, k), (j, b, m) in itertools.combinations(good, 2):
        if k == m and len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= least:
            links.append((i, j))
    roots = smallest_reachable([r[0] for r in rows], links)
    return {i: (sum(i in p for p in links), roots[i], i == roots[i]) for i, _, _ in rows}


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_vectors_equal_all_pairs(spark, table, request):
    frame = spark.read.parquet(f"{request.getfixturevalue(table)}/embeddings.parquet").dropDuplicates(["vec_id"]).where("vec_id is not null").persist()
    want = vectors_by_hand([(r.vec_id, r.embedding, r.label) for r in frame.collect()], 0.93)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()} == want


def test_clustered_copied_and_damaged_vectors(spark):
    draw = np.random.default_rng(3)  # made-up clusters whose members lie around the threshold
    centres = draw.normal(size=(12, 10))
    rows = [(i, (centres[i % 12] + draw.normal(size=10) * 0.28).tolist(), i % 2) for i in range(1500)]
    rows += [(2000 + i, rows[0][1], 0) for i in range(40)]
    rows += [(3000, None, 0), (3001, [], 0), (3002, [0.0] * 10, 0), (3003, [float("nan")] * 10, 0), (3004, rows[0][1], None), (3005, [1.0, None] * 5, 0), (3006, [1.0, 2.0], 0), (3007, [2.0, 4.0], 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()} == vectors_by_hand(rows, 0.93)
    assert near_vectors(frame.limit(0)).count() == 0
