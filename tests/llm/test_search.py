"""Token counts, ranked search and hard negatives against plain versions of the same work."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from locusforge.llm import hard_negatives, lexical_search, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(rng, n):
    """Made-up texts: words, letter runs, spaces, control strings and rare characters."""
    kinds = [lambda: " ".join(rng.choices(["the", "Model", "naïve", "données,", "x=1;", "</s>"], k=20)),
             lambda: "".join(rng.choices("ab ", k=50)),
             lambda: rng.choice("a= -▁") * rng.randint(1, 70) + "b",
             lambda: "".join(rng.choices("thersaion \n\t", k=80)),
             lambda: "".join(chr(rng.choice([rng.randint(0, 127), rng.randint(160, 55000), 0x1F600]))
                             for _ in range(20))]
    return [rng.choice(kinds)() for _ in range(n)]


@pytest.mark.parametrize("part, lookback", [(1 << 15, 64), (7, 64), (7, 1)])
def test_token_counts_equal_the_library(spark, part, lookback):
    rng = random.Random(part + lookback)
    texts = [None, "", " ", "<s>", *odd_texts(rng, 200), "long " * 20_000, "a" * 3000]
    if part == 7:
        texts = [t[:2000] if t else t for t in texts]
    rows = [(k, t, "x", -1) for k, t in enumerate(texts)] + [(5, texts[5], "x", -1), (None, "no id", "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, digest string, part long")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    wanted = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _, _ in rows]
    counts = token_counts.count_tokens(table, MODEL, part, lookback)
    assert Counter(map(tuple, counts.collect())) == Counter(wanted)
    assert token_counts.count_tokens(table.limit(0), MODEL).count() == 0


def ranking(documents, items, k):
    """Scores of all documents for all items, one by one."""
    terms = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
    small = {k: k + 32 for k in range(65, 91)}
    counts = [(i, Counter(terms.findall((t or "").translate(small)))) for i, t in documents]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // total)))
                        for t in set(terms.findall((text or "").translate(small))) & c.keys())
            if score:
                scores.append((-score, i is None, i))
        found += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k])]
    return Counter(found)


@pytest.mark.parametrize("segment", [1 << 24, 3000])
def test_search_ranks_as_a_full_comparison(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT", segment)
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["École", "ÉCOLE", "a-b"]
    documents = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(700)]
    documents += [(3, documents[3][1]), (900, documents[4][1]), (901, None), (902, " .,"),
                  (903, "w1 " * 50_000), (None, "w1 w2 École")]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(30)]
    items += [(50, None), (51, "unheard"), (52, "W1, w1: w2"), (53, "w1")]
    texts = spark.createDataFrame([(*d, 0, "x") for d in documents],
                                  "doc_id long, text string, score int, term string")
    wanted = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    found = lexical_search.search(texts, wanted, k=10)
    assert Counter(map(tuple, found.collect())) == ranking(documents, items, 10)
    assert lexical_search.search(texts.limit(0), wanted).count() == 0
    assert lexical_search.search(texts, wanted.limit(0)).count() == 0


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1])
    data, ends = lexical_search.packed(numbers)
    assert ends[-1] == len(data) and (lexical_search.unpacked(data.tobytes()) == numbers).all()


def all_negatives(rows, every):
    """Positives and negatives of every anchor from the scores of all rows."""
    rows = [(i, l, np.floor(np.array(v, float) * 256)) for i, v, l in rows
            if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-int(v @ vector), i, l) for i, l, v in rows if i != anchor)
        for s, i, _ in [r for r in scores if r[2] == label][:5]:
            near = [(j, -t) for t, j, l in scores if l != label and 30 * -s <= 100 * -t <= 90 * -s]
            found += [(anchor, i, k + 1, j, -s, t) for k, (j, t) in enumerate(near[:10])]
    return Counter(found)


@pytest.mark.parametrize("block, hoped", [(4096, 4), (50, 0.01)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block, hoped):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "FIRST", hoped)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 21))
    rows = [(k, [float(x) for x in centres[k % 4] + rng.normal(size=21)], int(rng.integers(3)))
            for k in range(600)]
    same = rows[40][1]
    rows += [(k, same, k % 2) for k in range(1000, 1100)]
    rows += [(2000, None, 1), (2020, same, None), (2040, [*same[:-1], math.nan], 1),
             (2060, [*same[:-1], None], 1), (2080, [*same[:-1], math.inf], 1), (None, same, 1),
             (2100, same, 77)]
    table = spark.createDataFrame([(*r, 0) for r in rows],
                                  "vec_id long, embedding array<double>, label int, score int")
    anchors = F.col("vec_id") % 20 == 0
    found = hard_negatives.mine(table.union(table.limit(30)), anchors)
    assert Counter(map(tuple, found.collect())) == all_negatives(rows, 20)
    assert hard_negatives.mine(table.limit(0), anchors).count() == 0
