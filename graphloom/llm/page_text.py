"""Extract the main text of web pages with a wrapper learned for each host.

The blocks of all pages of a host are counted by their place in the page's tree.  Text that
different pages repeat in one place is the site's template; places whose text varies hold
content.  The host's wrapper, a tree of these places, is aligned with each page by simple tree matching.
Names like "sidebar" only decide about varying text away from the place that holds most of it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import BATCH_BYTES, map_texts, pieces
from graphloom.llm.page_tree import Node, fold_repeats, match_trees, parse_page
from graphloom.session import materialize


@dataclass(eq=False)
class Slot(Node):
    """A place in the pages of a host: names of its template texts, and the characters a page has there of its own."""

    fixed: frozenset[int] = frozenset()
    own_chars: float | None = None
    inside: dict[str, Slot] = field(default_factory=dict)


def text_name(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def slots(node: Node, path: str = "") -> Iterator[tuple[str, Node]]:
    """All nodes of a folded tree that hold text, with the labels that lead to them."""
    if node.texts:
        yield path, node
    for child in node.children:
        yield from slots(child, f"{path}\n{child.label}")


def n_chars(texts: list[tuple[int, str]]) -> int:
    return sum(len(text) for _, text in texts)


def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its slots (with a null text) and their different texts.

    Pages are told apart by the longest block of their largest slot, so copies of an article count as one page.
    """
    names = ["host", "path", "text", "chars", "page"]
    for part in (part for batch in batches for part in pieces(batch, 1, BATCH_BYTES)):
        rows = []
        for host, html in zip(*(column.to_pylist() for column in part.columns)):
            found = list(slots(fold_repeats(parse_page(html))))
            if not found:
                continue
            largest = max((node.texts for _, node in found), key=n_chars)
            page = text_name(max((text for _, text in largest), key=len))
            for path, node in found:
                rows.append((host, path, None, 0, page))
                rows += [(host, path, text_name(text), len(text), page) for text in {text for _, text in node.texts}]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=names)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """A ``wrapper`` for each ``host`` as JSON: path, template texts and own characters of slots on two pages or more.

    A text is template if it is on two different pages and either on more than the square root of the number of
    pages with its slot, or in a slot whose texts are on two pages each on average, as where layouts or languages
    differ.  In the part of the pages that holds most of their own text, where articles may share paragraphs, it
    must be on nine tenths of five pages or more.  Every page of the host is counted.
    """
    blocks = pages.where("host != '' and html is not null").select("host", "html").mapInArrow(
        count_blocks, "host string, path string, text bigint, chars bigint, page bigint").distinct()
    texts = blocks.groupBy("host", "path", "text").agg(F.count("*").alias("n"), F.max("chars").alias("chars"))
    found = texts.groupBy("host", "path").agg(
        F.max(F.expr("if(text is null, n, 0)")).alias("pages"), F.count("text").alias("different"),
        F.sum(F.expr("if(text is null, 0, n)")).alias("all"), F.sum(F.expr("if(n = 1, chars, 0)")).alias("own"),
        F.collect_list(F.expr("if(text is not null and n > 1, struct(text, n), null)")).alias("repeated")).where("pages > 1")
    # The article's part is the element around the largest slot, unless that is the page itself.
    largest = found.groupBy("host").agg(F.max_by("path", F.struct(F.col("own") / F.col("pages"), "path")).alias("main"))
    around = "regexp_replace(main, '\\n[^\\n]*$', '')"
    found = found.join(largest, "host").withColumn("article", F.expr(
        f"path = main or (size(split({around}, '\\n')) > 3 and startswith(path, concat({around}, '\\n')))"))
    fixed = F.expr("""transform(filter(repeated, x -> if(article, pages >= 5 and 10 * x.n >= 9 * pages,
        x.n * x.n > pages or 2 * different <= all)), x -> x.text)""")
    slot = F.struct("path", fixed.alias("fixed"), (F.col("own") / F.col("pages")).alias("own"))
    return found.groupBy("host").agg(F.to_json(F.collect_list(slot)).alias("wrapper"))


def unpacked(wrapper: str) -> Slot:
    root = Slot("", "")
    for row in json.loads(wrapper):
        slot = root
        for label in row["path"].split("\n")[1:]:
            if label not in slot.inside:
                slot.inside[label] = Slot(label, "")
            slot = slot.inside[label]
        slot.fixed, slot.own_chars = frozenset(row["fixed"]), row["own"]
    return root


def arrange(slot: Slot, node: Node) -> Slot:
    """Put the slots that a page has in the page's order, which differs between layouts and which matching keeps."""
    slot.children = [arrange(slot.inside[child.label], child) for child in node.children if child.label in slot.inside]
    return slot


def main_text(html: str, wrapper: Slot | None) -> str:
    """The article's blocks in page order, joined by a space.

    The main slot is the one where the host's pages, or this page if no other has the slot, hold most text of their
    own.  Elements whose names speak against an article go unless the main slot lies inside.  If it lies
    in an ``article`` or ``main`` element, only the text of such elements is given.
    """
    tree = fold_repeats(parse_page(html))
    known = {node: slot for slot, node in match_trees(arrange(wrapper, tree), tree)[1]} if wrapper else {}
    left, weight = {}, {}
    for _, node in slots(tree):
        slot = known.get(node)
        left[node] = [x for x in node.texts if text_name(x[1]) not in slot.fixed] if slot and slot.fixed else node.texts
        if left[node]:
            weight[node] = n_chars(left[node]) if slot is None or slot.own_chars is None else slot.own_chars
    if not weight:
        return ""
    largest = max(weight, key=lambda node: (weight[node], n_chars(left[node])))

    def kept(node: Node) -> tuple[bool, list[tuple[int, str]]]:
        """Whether the main slot lies inside, and the blocks to keep."""
        holds, blocks = node is largest, list(left.get(node, ())) if node.main or not largest.main else []
        for child in node.children:
            inside, more = kept(child)
            holds |= inside
            blocks += more
        return holds, blocks if holds or not node.aside else []

    return " ".join(text for _, text in sorted(kept(tree)[1]))


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``text`` of every page: character references decoded, white space in a block made one space.

    ``pages`` has url and html.  A null or empty page gives an empty text; a page without a host
    in its url, or of a host without a second page, is read without a wrapper.
    """
    pages = pages.withColumn("host", F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)))
    # Written first, so that Spark knows their size and need not shuffle the pages where the wrappers are small.
    with_wrapper = pages.join(materialize(learn_wrappers(pages), "wrappers"), "host", "left")
    # The wrapper travels in front of its page, parted by a character that is in neither.
    joined = with_wrapper.withColumn("both", F.concat(F.coalesce("wrapper", F.lit("")), F.lit("\0"), F.coalesce(
        F.translate("html", "\0", ""), F.lit(""))))
    known: dict[str, Slot | None] = {"": None}

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        made = []
        for text in texts.to_pylist():
            wrapper, _, html = text.partition("\0")
            if wrapper not in known:
                if len(known) > 1000:
                    known.clear()
                known[wrapper] = unpacked(wrapper) if wrapper else None
            made.append(main_text(html, known[wrapper]))
        return {"text": pa.array(made, pa.string())}

    return map_texts(joined, "both", read, "text string", keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
