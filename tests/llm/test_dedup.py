"""Near duplicates, line boilerplate and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from locusforge.llm import decontamination, lines, simhash
from locusforge.llm.graph import connected_components
from locusforge.llm.scratch import Scratch

WORDS = [f"w{k}" for k in range(400)]
DOCS = "doc_id bigint, text string, lang string, source string, component_id string"


def docs(spark, rows):
    """Rows of (id, text, source), with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "en", s, "x") for i, t, s in rows], DOCS)


def components(marks: dict[int, int], bits: int) -> dict[int, int]:
    ids, f = np.array(list(marks)), np.array(list(marks.values()), np.uint64)
    near, low = np.bitwise_count(f[:, None] ^ f[None]) <= bits, ids.copy()
    while True:
        new = np.array([low[row].min() for row in near])
        if (new == low).all():
            return dict(zip(ids.tolist(), low.tolist()))
        low = new


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    grams = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", "a"), (4, "one", "a"), (5, "ONE", None)]
    base = [rng.choice(WORDS) for _ in range(400)]
    for k in range(150):  # near copies of one text, some linked only through others
        text = list(base)
        for _ in range(rng.randint(0, 12)):
            text[rng.randrange(400)] = rng.choice(WORDS)
        rows.append((100 - k if k < 50 else 1000 + k, " ".join(text), "a"))
    rows += [(5000 + k, " ".join(rng.choices(WORDS, k=50)), "b") for k in range(100)]
    found = simhash.near_duplicates(docs(spark, rows)).collect()
    marks = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == marks and len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == components(marks, 4)


@pytest.mark.parametrize("size", [40, 400])
def test_buckets_of_any_size_lose_no_link(size):
    """Fingerprints around one centre share buckets above and below the sweep size."""
    rng = random.Random(size)
    marks = {k: sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 6))))
             for k in range(size)}
    f, links = np.array(list(marks.values()), np.uint64), set()
    for first, width in simhash.segments(4):
        for bit in range(first, first + width):
            mask = np.uint64(((1 << width) - 1 << first) & ~(1 << bit))
            order = np.argsort(f & mask, kind="stable")
            a, b = simhash.bucket_links(np.full(size, bit), (f & mask)[order].view(np.int64), f[order],
                                        order, np.array([s for s, _ in simhash.segments(4)]), 4)
            links |= set(zip(a.tolist(), b.tolist()))
    low = {k: k for k in marks}
    for _ in range(size):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    assert low == components(marks, 4)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(90, 91), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, Scratch(spark, "t")).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {91: 90}


def test_empty_documents_table(spark):
    none = docs(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert lines.drop_boilerplate(none).count() == 0


def test_frequent_lines_of_a_site_are_dropped(spark):
    rows = [(k, f"own {k}\n menu \n\nlast {k}", "a") for k in range(10)]
    rows += [(20 + k, "a copied page\nof two lines", "a") for k in range(50)]  # one page, copied
    rows += [(80, "menu", "b"), (81, "menu", None), (82, None, "a"), (83, "", "a")]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in lines.drop_boilerplate(
        docs(spark, rows), ratio=0.5, min_pages=5).collect()}
    want = {i: (t, 0) for i, t, _ in rows} | {k: (f"own {k}\n\nlast {k}", 1) for k in range(10)}
    assert found == want


def test_menus_longer_than_the_text_of_a_page_are_dropped(spark):
    rng = random.Random(12)
    rows, own = [], {}
    for site in range(10):
        menu = [" ".join(rng.choices(WORDS, k=12)) for _ in range(10)]
        for k in range(60):
            own[len(rows)] = " ".join(rng.choices(WORDS, k=20))
            rows.append((len(rows), "\n".join([*menu[:5], own[len(rows)], *menu[5:]]), f"s{site}"))
    table = docs(spark, rows).selectExpr("*", "doc_id as _site", "doc_id as _kept", "'x' as lines")
    found = lines.drop_boilerplate(table)
    assert found.columns == [*table.columns, "dropped_lines"]
    assert {r.doc_id: r.text for r in found.where("_site = doc_id and _kept = doc_id").collect()} == own


def test_near_copies_of_a_page_keep_their_lines(spark):
    rng = random.Random(8)

    def page(n):
        return [" ".join(rng.choices(WORDS, k=40)) for _ in range(n)]

    article, rows = page(20), []
    for k in range(100):  # every third page is the article with one line of its own
        own = list(article) if k % 3 == 0 else page(8)
        own[k % len(own)] = " ".join(rng.choices(WORDS, k=40))
        rows.append((k, "\n".join(["home news contact", *own]), "a"))
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(docs(spark, rows)).collect()}
    assert found == {k: t.partition("\n")[2] for k, t, _ in rows}


def test_passages_within_the_similarity_are_found(spark):
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices(WORDS, k=rng.randint(16, 60)))) for k in range(60)]
    rows, want = [], {}
    for k, text in items:
        words = text.split()
        for _ in range(len(words) // 10):  # a tenth of the words replaced, dropped or added
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
        around = [" ".join(rng.choices(WORDS, k=80)) for _ in range(2)]
        rows.append((k, f"{around[0]} {' '.join(words).upper()}, {around[1]}", "a"))
        want[k] = k
    rows += [(1000 + k, " ".join(rng.choices(WORDS, k=300)), "a") for k in range(50)]
    rows += [(2000, None, "a"), (2001, "", "a"), (2002, items[3][1], "a")]
    benchmark = spark.createDataFrame(items + [(99, None), (98, ""), items[0]], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.find_passages(docs(spark, rows), benchmark).collect()}
    assert found.pop(2002) == [3]
    assert not [i for i in found if i >= 1000]
    assert all(items == [want[i]] for i, items in found.items())
    assert len(found) >= 0.95 * len(want)
    assert decontamination.find_passages(docs(spark, rows), benchmark.limit(0)).count() == 0


def test_passages_of_several_passes_are_merged_by_row(spark, monkeypatch):
    rng = random.Random(11)
    items = [(k, " ".join(rng.choices(WORDS, k=30))) for k in range(5)]
    both, last = f"{items[0][1]} {items[3][1]} {items[4][1]}", items[4][1]
    rows = [(1, both, "a"), (1, both, "a"), (1, last, "a"), (None, both, "a"), (2, "none", "a")]
    benchmark = spark.createDataFrame([*items, (4, items[1][1])], "item_id long, text string")
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    found = decontamination.find_passages(docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_ids, r.similarity) for r in found) == [
        (0, [0, 3, 4], [1, 1, 1]), (1, [0, 3, 4], [1, 1, 1]), (1, [0, 3, 4], [1, 1, 1]),
        (1, [4], [1])]


def test_edit_distance_to_a_prefix():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
        return min(row)

    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 9))
        assert decontamination.edits(a, b, 99) == plain(a, b)
