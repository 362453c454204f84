"""Exact, near, line and vector de-duplication against brute force on small rows.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from hotelpulse.llm import exact_dedup, line_dedup, simhash, vector_dedup

ODD_TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a\tb", "A b", "a b ", "é " * 700, "é " * 700 + "x", "word " * 3000, "word " * 3000, "one\ntwo"]


def documents(spark, texts, **extra):
    names = ["doc_id", "text", *extra]
    rows = [(i, t, *[v[i] for v in extra.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {n} string" for n in names[2:]))


def test_equal_texts_form_groups(spark):
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(spark, ODD_TEXTS), block_chars=64).collect()}
    normal = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in ODD_TEXTS]
    for i, text in enumerate(normal):
        assert found[i]["keep_id"] == normal.index(text)
        assert found[i]["group_size"] == normal.count(text)
        assert found[i]["kept"] == (normal.index(text) == i)
        assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_texts_whose_keys_collide_stay_apart(spark, monkeypatch):
    strong = exact_dedup.content_key
    monkeypatch.setattr(exact_dedup, "content_key", lambda block, seed: strong(block.substr(1, 1), 0) if seed == 1 else strong(block, seed))
    found = exact_dedup.exact_duplicates(documents(spark, ["same", "some", "same"])).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {0: 0, 1: 1, 2: 0}


@pytest.mark.parametrize("keep", [exact_dedup.without_exact_duplicates, simhash.without_near_duplicates])
def test_kept_documents_keep_their_columns_and_repeated_rows_go(spark, keep):
    docs = documents(spark, ["a b c d", "a b c d", "quite another text"], row=["x", "y", "z"], key=["k", None, "k"])
    repeated = docs.unionByName(docs.filter("doc_id <> 1"))
    kept = keep(repeated)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(0, "a b c d", "x", "k"), (2, "quite another text", "z", "k")]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), seed=42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def test_fingerprints_follow_their_definition(monkeypatch):
    texts = [*ODD_TEXTS, "one two three four", "ONE two  three four É", "x"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash.word_slices, "__defaults__", (7,))
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 3, 4)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"))
    expected = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}
    assert {tuple(r) for r in pairs.collect()} == expected


def test_chains_of_near_duplicates_form_groups(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(600)]
    texts = [" ".join(base), " ".join(base[:-1] + ["changed"]), " ".join(rng.choices(words, k=300)), None, ""]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert found == components(range(len(texts)), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)


def test_shared_lines_go_but_for_their_first_occurrence(spark):
    texts = ["menu\nown 0\n\nmenu", " menu \nown 1", "own 2\nmenu", "menu", None, "rare\nmenu", "rare"]
    sources = ["a", "b", "c", None, "d", "a", "b"]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"])
             for r in line_dedup.drop_shared_lines(documents(spark, texts, source=sources), min_sites=4).collect()}
    assert found == {0: ("menu\nown 0\n", 4, 1), 1: ("own 1", 2, 1), 2: ("own 2", 2, 1), 3: ("", 1, 1), 4: (None, 1, 0), 5: ("rare", 2, 1), 6: ("rare", 1, 0)}


def test_line_counts_near_the_threshold_are_exact(spark):
    rows = [(f"line {n}", f"site {s}") for n in (37, 39, 40, 41, 60) for s in range(n)]
    docs = documents(spark, [r[0] for r in rows], source=[r[1] for r in rows])
    gone = defaultdict(int)
    for r, (line, _) in zip(line_dedup.drop_shared_lines(docs, min_sites=40).orderBy("doc_id").collect(), rows):
        gone[line] += r["n_removed"]
    assert dict(gone) == {"line 37": 0, "line 39": 0, "line 40": 39, "line 41": 40, "line 60": 59}


@pytest.mark.parametrize("part_rows", [2000, 7])
def test_vector_links_match_brute_force(spark, part_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 24))
    vectors = [c + rng.standard_normal(24) * s for c in centres for s in (0.05, 0.1, 0.2, 0.3, 0.35, 0.4) for _ in range(4)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1e-200] * 24, [1e200] * 24, [1.0] * 23]
    rows += [(len(vectors) + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), part_rows=part_rows).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum()
    group = components(range(len(vectors)), lambda a, b: near[a, b])
    assert np.mean([found[i]["component_id"] == group[i] for i in range(len(vectors))]) > 0.95
    n = len(vectors)
    assert [found[n + i]["n_links"] for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert found[n + 6]["component_id"] == n + 5 and not found[n + 6]["kept"]


def test_copies_of_a_vector_count_as_links_without_being_paired(spark, monkeypatch):
    sizes = []
    compare = vector_dedup.hashed_vectors
    monkeypatch.setattr(vector_dedup, "hashed_vectors", lambda distinct, *a: sizes.append(distinct.count()) or compare(distinct, *a))
    close, far = [1.0, 0.1, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]
    rows = [(i, [1.0, 0.0, 0.0, 0.0]) for i in range(3000)] + [(3000, close), (3001, close), (3002, far), (3003, None), (3003, None)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    groups = {tuple(r) for r in found.groupBy("component_id", "n_links").count().collect()}
    assert groups == {(0, 3001, 3002), (3002, 0, 1), (3003, 0, 2)}
    assert sizes == [3]


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, exact_dedup.without_exact_duplicates, simhash.near_duplicates,
                                      simhash.without_near_duplicates, line_dedup.drop_shared_lines])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [], source=[])).count() == 0


def test_shared_lines_equal_a_plain_count(spark):
    rng = random.Random(3)
    lines = [f"line {i}" for i in range(12)] + ["", " ", "\t", "\u3000"]
    # made-up texts, half of them with Windows line ends
    rows = [(i, rng.choice(["\n", "\r\n"]).join(rng.choices(lines, k=rng.randrange(9))), f"s{rng.randrange(7)}") for i in range(60)]
    rows += [(60, None, "s1"), (61, "", None), (62, "line 0 \r\n\r\nonly here\n" * 3000, None)]
    sites, seen = {}, set()
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(), set()).add(source)
    wanted = {}
    for doc_id, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            name = line.strip()
            if not name or len(sites[name]) < 5 or name not in seen:
                kept.append(line)
            seen.add(name)
        wanted[doc_id] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs).collect()} == wanted
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
