"""Search, similarity join and fill-in-the-middle against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import fill_in_middle, ngram_join, reversed_search
from graphloom.llm.boundary_set import SPAN, BoundarySet


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("share", [0.0005, 0.3, 0.9999])
def test_boundary_set_finds_ranks_and_places(share):
    rng = np.random.default_rng(1)
    marks = rng.random(SPAN * 2 + 99) < share
    marks[SPAN:SPAN + 5000] = True
    places, found = np.flatnonzero(marks), BoundarySet(marks)
    ranks = rng.integers(0, len(places), 500)
    assert (found.select(ranks) == places[ranks]).all()
    at = np.append(rng.integers(0, len(marks), 500), [0, SPAN, len(marks) - 1])
    assert (found.rank(at) == np.searchsorted(places, at)).all()


def test_documents_are_cut_between_units_and_restored(spark, docs, rows, no_docs):
    rows = [*rows, *[(1000 + i, text, None, None, 0) for i, text in enumerate(["holds <P> a mark", "x" * 70_000, "é7" * 50_000])]]
    frame = spark.createDataFrame(rows, docs.schema)
    want = []
    for doc_id, text, *_ in rows:
        text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        i, j = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want.append((doc_id, len(units), "plain", None, None, text))
        elif h[3] % 100 < 20:
            want.append((doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            want.append((doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
    assert {r[2] for r in want} == {"plain", "spm", "psm"}
    found = fill_in_middle.rearrange(frame, ["doc_id"])
    assert collected(found) == sorted(want, key=str)
    restored = found.select("doc_id", fill_in_middle.restored_text(F.col("output"), F.col("form")))
    assert collected(restored) == sorted(((r[0], r[1] or "") for r in rows), key=str)
    # Extra columns pass, those named like a result give way; a missing id still has a defined result.
    clash = frame.selectExpr("if(doc_id < 5, null, doc_id) as doc_id", "text", "1 as n", "2 as draws", "3 as k0")
    assert fill_in_middle.rearrange(clash, clash.columns).where("k0 = 3 and draws = 2").count() == len(rows)
    assert fill_in_middle.rearrange(no_docs, ["doc_id"]).isEmpty()


def test_best_documents_of_each_item(spark, docs, rows, no_docs):
    items = [(1, rows[60][1]), (2, "a b a É"), (3, None), (4, "?"), (5, "unheard of"), (2, "word"), (1, rows[60][1])]
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r[1])) for i, r in enumerate(rows)}
    held = Counter(t for words in terms.values() for t in set(words))
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    want = []
    for item_id, text in set(items):
        scores = []
        for i, words in terms.items():
            count, m = Counter(words), 75 + 25 * len(words) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) *
                        (10**9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) if count[t])
            scores += [(-score, rows[i][0])] * (score > 0)
        want += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert collected(reversed_search.rank_documents(docs, benchmark, k=7)) == sorted(want, key=str)
    blocks = reversed_search.rank_documents(docs, benchmark, k=7, block_bytes=300)
    assert collected(blocks) == sorted(want, key=str)
    assert reversed_search.rank_documents(no_docs, benchmark).isEmpty()
    assert reversed_search.rank_documents(docs, benchmark.limit(0)).isEmpty()


def plain_components(rows):
    sets, least = {}, {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        least[doc_id] = doc_id
    pairs = [(a, b) for a, x in sets.items() for b, y in sets.items()
             if a < b and x and 100 * len(x & y) >= 90 * len(x | y)]
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return {(doc_id, len(sets[doc_id]), least[doc_id]) for doc_id in sets}


@pytest.fixture(scope="module")
def edited(rows):
    """The common rows and made-up chains of texts that each differ from the last in a word, from short to long."""
    rng = np.random.default_rng(3)
    texts = []
    for size in (9, 11, 12, 20, 23, 31, 40, 60, 150):
        words = [f"w{k}" for k in rng.integers(0, 400, size)]
        for step in range(8):
            texts.append(" ".join(words))
            words = [*words[:-1], f"new{step}", words[-1]] if step % 2 else [*words, f"W{step}"]
    return [*rows, *[(2000 - i, text, "en", "s", 0) for i, text in enumerate(texts)]]


@pytest.mark.parametrize("boundary", [None, 29])
def test_components_of_similar_ngram_sets(spark, docs, edited, no_docs, monkeypatch, boundary):
    if boundary:
        monkeypatch.setattr(ngram_join, "choose_boundary", lambda sets: boundary)
        monkeypatch.setattr(ngram_join, "BLOCK", 2)
        monkeypatch.setattr(ngram_join, "MANY", 3)
    want = plain_components(edited)
    assert len({r[2] for r in want}) < len(want) - 40
    assert set(map(tuple, ngram_join.link_similar(spark.createDataFrame(edited, docs.schema)).collect())) == want
    if not boundary:
        assert ngram_join.link_similar(no_docs).isEmpty()
