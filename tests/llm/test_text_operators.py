"""Text operators against plain versions of what they compute, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from graphloom.llm import (decontaminate, language, log_bilinear, near_duplicates, packing, page_text, page_tree,
                           quality_network, quality_rules, repeated_passages, token_files)
from graphloom.llm.fm_index import FMIndex, suffix_order


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def letters_and_digits(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        text = np.append(rng.integers(0, 5, rng.integers(1, 150)), 0)
        separators = np.cumsum(text == 0)
        suffixes = [[(0, separators[j]) if text[j] == 0 else (1, text[j]) for j in range(i, len(text))]
                    for i in range(len(text))]
        assert list(suffix_order(text)) == sorted(range(len(text)), key=suffixes.__getitem__)
        index, patterns = FMIndex(text, 5, 4), rng.integers(1, 5, (20, 4))
        lengths = rng.integers(1, 5, 20)
        for pattern, n, low, high in zip(patterns, lengths, *index.search(patterns, lengths)):
            want = [i for i in range(len(text) - n + 1) if (text[i:i + n] == pattern[:n]).all()]
            assert sorted(index.locate(np.arange(low, high))) == want


def test_benchmark_passages(spark, docs, rows, no_docs):
    items = [(1, rows[60][1]), (2, "a b"), (3, rows[60][1]), (4, None), (5, "?"), (10, rows[63][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = letters_and_digits(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = letters_and_digits(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[k:k + size])):
                    hit, found = hit | set(range(k, k + size)), found | ids
        want.append((doc_id, len(words), len(hit), sorted(found)))
    assert any(row[2] for row in want)
    found = decontaminate.find_passages(docs, benchmark, ["doc_id"])
    assert collected(found.drop("spans")) == sorted(want, key=str)
    assert found.where("n_hit != aggregate(spans, 0L, (n, s) -> n + s.last - s.first)").isEmpty()
    # Repeated documents and items that share an id give the same results in any number of blocks.
    benchmark = benchmark.union(benchmark.selectExpr("item_id + 1", "text"))
    results = [collected(decontaminate.find_passages(docs, benchmark, ["doc_id", "lang"], block_bytes=n)) for n in (10**6, 200)]
    assert results[0] == results[1] and len(results[0]) == len(rows)
    assert decontaminate.find_passages(no_docs, benchmark, ["doc_id"]).isEmpty()
    assert decontaminate.find_passages(docs, benchmark.limit(0), ["doc_id"]).where("n_hit > 0").isEmpty()


def test_stages_leave_other_columns_alone(spark, docs, rows, sf):
    named = docs.selectExpr("*", "doc_id * 2 as n_words", "doc_id * 3 as _id", "'x' as spans")
    for stage in (decontaminate.drop_contaminated, repeated_passages.remove_repeats):
        kept = stage(spark, named, sf)
        assert kept.columns == named.columns and kept.count() > len(rows) / 2
        assert kept.where("n_words != doc_id * 2 or _id != doc_id * 3 or spans != 'x'").isEmpty()


def test_packed_pieces_cover_every_token(docs, rows, no_docs, tokenizer):
    pieces = packing.pack_documents(docs.distinct(), capacity=256).toPandas()
    want = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in rows}
    for doc_id, part in pieces.sort_values("start").groupby("doc_id"):
        ids, at = want.pop(doc_id), 0
        for piece in part.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert not want
    sizes = []
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all()
        sizes.append(part["length"].sum())
    assert max(sizes) <= 256 and sum(256 - n for n in sizes if n & (n - 1)) < 0.05 * sum(sizes)
    assert packing.pack_documents(no_docs).isEmpty()


def test_token_files_round_trip(docs, rows, no_docs, tokenizer, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    files = token_files.write_tokens(docs, folder, width=64)
    want, at = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert collected(token_files.read_documents(files, folder)) == sorted(want, key=str)
    first = files.orderBy("part").first()
    ids, mask = token_files.TokenFile(folder, first["name"]).sequence(0)
    assert len(ids) == len(mask) == 64 and mask.sum() == min(64, first["n_tokens"])
    assert token_files.read_documents(token_files.write_tokens(no_docs, folder), folder).isEmpty()


def test_language_model_scores(docs, rows, no_docs):
    training = docs.where("doc_id % 3 != 0")
    found = log_bilinear.score_documents(docs, training, ["doc_id"]).collect()
    tokens = {r[0]: [*split(lower(r[1])), "\n"] for r in rows}
    count = Counter(w for r in rows if r[0] % 3 for w in tokens[r[0]])
    total, size = count.total(), len(count)
    assert len(found) == len(rows)
    for row in found:
        words = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(words), sum(count[w] > 0 for w in words), total)
        base = sum(math.log10((count[w] + 1) / (total + size + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert log_bilinear.score_documents(docs, no_docs, ["doc_id"]).where("n_known > 0").isEmpty()


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    n = log_bilinear.OWN + log_bilinear.SHARED
    shapes = {"vectors": (n, 24), "next": (n, 24), "near": (24, 24), "far": (24, 24), "bias": (n,)}
    model = {k: rng.standard_normal(s).astype(np.float32) * 0.3 for k, s in shapes.items()}
    predictor = log_bilinear.ClassPredictor(model)
    scores = predictor.score(np.arange(n), np.full(n, 5), np.full(n, 900))
    assert (10.0 ** scores).sum() == pytest.approx(1, abs=1e-3)


def plain_classes(rows):
    shingles, parent = {}, {r[0]: r[0] for r in rows}
    for doc_id, text, *_ in rows:
        if words := letters_and_digits(text):
            shingles[doc_id] = Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, x in shingles.items():
        for b, y in shingles.items():
            if a < b and (common := x.keys() & y.keys()):
                both = x.keys() | y.keys()
                alike = sum(1 / sum(max(x[k] / x[i], y[k] / y[i]) for k in both) for i in common)
                if alike >= 0.8 - 1e-9:
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {x: root(x) for x in parent}


def test_near_duplicate_classes(docs, rows, no_docs):
    want = plain_classes(rows)
    assert len(set(want.values())) < len(want) - 5
    assert {r[0]: r[1] for r in near_duplicates.group_near_duplicates(docs).collect()} == want
    assert {r[0]: r[1] for r in near_duplicates.group_near_duplicates(docs, block=2).collect()} == want
    assert near_duplicates.group_near_duplicates(no_docs).isEmpty()


def test_texts_of_one_repeated_phrase_are_near_duplicates(spark):
    # Made-up texts: the same five words a hundred times, then twenty of their own.
    texts = ["one two three four five " * 100 + " ".join(f"{name}{k}" for k in range(20)) for name in "ab"]
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    assert set(plain_classes(rows).values()) == {0}
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, lang string, "
                                                                        "source string, n_chars int"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_only_texts_with_common_rare_shingles_are_compared(spark):
    # Made-up pages: all share a template of 70 words; two of them also share most of the rest.
    template = " ".join(f"t{k}" for k in range(70))
    texts = [f"{template} " + " ".join(f"own{i}x{k}" for k in range(40)) for i in range(60)]
    texts.append(texts[0] + " end")
    made = near_duplicates.shingle_bytes(pa.array(texts))
    shingles = spark.createDataFrame([(i, *x) for i, x in enumerate(zip(*(made[c].to_pylist() for c in made)))],
                                     "rep long, shingles binary, counts binary")
    members = spark.createDataFrame([(i, True) for i in range(61)], "rep long, outside boolean")
    placed = near_duplicates.share_rare_shingles(members, shingles, 8)
    assert {r["rep"] for r in placed.collect()} == {0, 60}
    assert {tuple(sorted(r)) for r in near_duplicates.link_members(placed, shingles).collect()} == {(0, 60)}


@pytest.mark.parametrize("frequent", [1 << 13, 3])
def test_repeated_passages(docs, rows, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)  # also with windows that travel one by one
    words = [split(r[1]) for r in rows]
    count = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    want = []
    for row, w in zip(rows, words):
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((row[0], len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(r[2] for r in want) > 1000
    assert collected(repeated_passages.cut_texts(docs, ["doc_id"], with_text=False)) == sorted(want, key=str)
    assert repeated_passages.cut_texts(no_docs, ["doc_id"], with_text=False).isEmpty()


def test_a_line_in_many_documents_fills_no_group(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 50)
    line = " ".join(f"license{k}" for k in range(40))
    docs = spark.createDataFrame([(i, " ".join([*(f"a{i}.{k}" for k in range(40)), line, *(f"z{i}.{k}" for k in range(40))]))
                                  for i in range(400)], "doc_id long, text string").repartition(4)
    groups = repeated_passages.distinct_slices(docs, repeated_passages.choose_slices(docs)).groupBy("part").count()
    assert groups.agg({"count": "max"}).first()[0] < 50
    found = repeated_passages.cut_texts(docs, ["doc_id"], with_text=False)
    assert {(r["n_words"], r["n_removed"]) for r in found.collect()} == {(120, 40)}


def test_quality_statistics(docs, rows, no_docs):
    want = []
    for doc_id, text, *_ in rows:
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        twice = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(twice)))
    found = quality_rules.judge_documents(docs)
    assert collected(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
                     ) == sorted(want, key=str)
    assert found.where("kept and base_failed").isEmpty()
    assert quality_rules.judge_documents(no_docs).isEmpty()


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = np.random.default_rng(0)
    ends = ["##" if i % 20 == 0 else "" for i in range(400)]
    rows = [(i, " ".join("x" * n + end for n in rng.integers(2, 9, 60)), "en", "s") for i, end in enumerate(ends)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in found.where("not kept").collect()} == set(range(0, 400, 20))


def test_languages(spark, sf, no_docs, docs):
    found = language.document_languages(spark, sf).join(
        spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.select(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
    none = language.identify_language(docs, language.learn_profiles(no_docs), ["doc_id"])
    assert {r["lang_pred"] for r in none.collect()} == {"und"}
    wordless = language.identify_language(docs, language.learn_profiles(docs), ["doc_id"]).where("doc_id < 4")
    assert {r["lang_pred"] for r in wordless.collect()} == {"und"}


def test_quality_network(spark, sf, docs, no_docs):
    found = quality_network.quality_scores(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where(
        "held_out and quality is not null").toPandas()
    good, bad = (found[found["quality"] == k]["score"].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.9
    model = quality_network.learn_quality(no_docs, no_docs.selectExpr("doc_id", "n_chars as quality"))
    scores = quality_network.score_quality(docs, model, ["doc_id"]).toPandas()["score"]
    assert scores.between(0, 1).all() and len(scores) == docs.count()


# A made-up page with unclosed tags, a menu, comments and a script that holds markup.
PAGE = """<html><body><header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><main><h1>Title &amp; more</h1>
<p>Some <b>bo</b>ld<br>text {0}<p>Caf&eacute;&nbsp; {0} closes<p>Follow our feed<div class="user-comments"><p>First!</div></main>
<aside>Ad</aside><script>var x = "<p>no</p>"</script><footer>&copy; us</footer>"""


def test_page_text_without_template(spark):
    pages = [(i, f"http://a.example.com/{i}", PAGE.format(f"story number {i}")) for i in range(6)]
    pages += [(6, None, PAGE.format("alone")), (7, "http://b.example.com", None), (8, "http://b.example.com", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(frame, ["page_id"]).collect()}
    assert found[3] == "Some bold text story number 3 Café story number 3 closes"
    assert found[6] == "Title & more Some bold text alone Café alone closes Follow our feed"
    assert found[7] == found[8] == ""
    assert page_text.extract_text(frame.limit(0), ["page_id"]).isEmpty()


def extracted(spark, htmls):
    pages = [(i, f"http://c.example.com/{i}", html) for i, html in enumerate(htmls)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    return [r["text"] for r in page_text.extract_text(frame, ["page_id"]).orderBy("page_id").collect()]


def test_article_stays_whatever_its_container_is_called(spark):
    # Made-up pages whose article lies in elements that mostly hold something else.
    page = """<form><div class="widget Blog sidebar"><p>{0} is a long enough story about the number {0}.</p>
<div class="comments"><p>Reply {0}</p></div></div></form><div class="ad">Buy {0}</div>"""
    assert extracted(spark, [page.format(f"n{i}") for i in range(6)]) == [
        f"n{i} is a long enough story about the number n{i}." for i in range(6)]


def test_template_is_learned_from_all_different_pages(spark):
    # Made-up pages: two of one layout, two of another, and an error page at many addresses.
    one = "<div><p>Read this on our site</p></div><section><p>Story {0} goes on for a while, {0}.</p></section>"
    two = "<section><p>Item {0} costs a lot of money, {0}.</p></section><div><ul><li>All prices with tax</ul></div>"
    found = extracted(spark, [one.format(1), one.format(2), two.format(3), two.format(4), *["<p>Not found</p>"] * 20])
    assert found == ["Story 1 goes on for a while, 1.", "Story 2 goes on for a while, 2.",
                     "Item 3 costs a lot of money, 3.", "Item 4 costs a lot of money, 4.", *["Not found"] * 20]


def test_articles_keep_what_they_share(spark):
    # Made-up pages: two versions of one article among others, and a sentence that a third of all articles hold.
    page = "<html><body><div><ul><li>Menu</ul></div><div><article>{0}</article></div></body></html>"
    shared = "<p>Both versions begin with this paragraph.<p>And they go on with this one."
    articles = [f"{shared}<p>Closing number {i} of the article, in other words." for i in (1, 2)]
    articles += [f"<p>Article {i} is about the number {i} and nothing else." + "<p>Seen before." * (i % 3 == 0)
                 for i in range(12)]
    found = extracted(spark, [page.format(x) for x in articles])
    assert all(text.startswith("Both versions begin with this paragraph. And they go on") for text in found[:2])
    assert [text.endswith("Seen before.") for text in found[2:]] == [i % 3 == 0 for i in range(12)]
    assert not any("Menu" in text for text in found)


def test_trees_align_in_order():
    a, b = (page_tree.parse_page(x) for x in ("<div><h1>x</h1><ul></ul></div>", "<div><p>y</p><h1>z</h1></div>"))
    size, pairs = page_tree.match_trees(a, b)
    assert size == 3 and [x.tag for x, _ in pairs] == ["", "div", "h1"]


def test_token_folder_without_a_scheme_lies_in_the_default_file_system(spark):
    assert token_files.file_uri(spark, "/shared/tokens") == "file:///shared/tokens"
    assert token_files.file_uri(spark, "file:///shared/tokens") == "file:///shared/tokens"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://all/")
    conf.set("fs.viewfs.mounttable.all.link./shared", "file:///tmp")
    try:
        assert token_files.file_uri(spark, "/shared/tokens") == "viewfs://all/shared/tokens"
    finally:
        conf.set("fs.defaultFS", before)
