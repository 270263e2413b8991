"""Quality rules and scores, language model, page texts, archives, chats and packing."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from locusforge.llm import (chat, html_text, language_model, packing, quality_classifier,
                            quality_rules, warc)

COMMON = {lang: words.split() for lang, words in quality_rules.COMMON_WORDS.items()}


def prose(rng, lang="en", n=200):
    """Invented prose: common words of a language between made-up ones."""
    made = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(3, 9))) for _ in range(n)]
    words = [rng.choice(COMMON[lang]) if rng.random() < 0.4 else w for w in made]
    return ". ".join(" ".join(words[k:k + 9]).capitalize() for k in range(0, n, 9)) + "."


def test_counts_of_a_text():
    text = "a b c\nx\n\na b c d\x0b## |\nx"
    assert quality_rules.text_counts(text.encode()) == (11, 12, 3, 1, 6)
    assert quality_rules.text_counts("été Ünï".encode())[:2] == (2, 6)
    assert quality_rules.text_counts(None) == (0, 0, 0, 0, 0)


def test_broken_texts_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, lang), lang) for k, lang in enumerate(["en", "fr", "de", "es"] * 10)]
    bad = {100: " ".join(w + "###" for w in prose(rng).split()), 101: prose(rng).upper(),
           102: " | ".join(prose(rng).split()), 103: "word " * 300, 104: "too short", 105: "", 106: None}
    rows += [(i, t, "en") for i, t in bad.items()] + [(200, prose(rng), None), (201, "ж " * 99, "ru")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(table).collect()}
    assert kept == {i: i not in bad and i != 201 for i, _, _ in rows}
    assert quality_rules.judge(table.limit(0)).count() == 0


def test_quality_scores_tell_good_texts(spark):
    rng = random.Random(4)
    good = {k: prose(rng) for k in range(200)}
    bad = {k: " ".join(w + "$$" for w in prose(rng).split()) for k in range(200, 260)}
    table = spark.createDataFrame([*good.items(), *bad.items(), (999, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(0, 200, 2)], "doc_id long")
    scores = {r.doc_id: r.score for r in quality_classifier.score(table, trusted).collect()}
    assert len(scores) == 261 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([scores[k] > 0.5 for k in range(1, 200, 2)]) > 0.95
    assert np.mean([scores[k] < 0.3 for k in bad]) > 0.9
    assert {r.score for r in quality_classifier.score(table, trusted.limit(0)).collect()} == {0.5}


def test_language_model_scores(spark):
    rng = random.Random(6)
    # Word endings tell two invented languages apart, so neighbouring words help.
    rows = [(k, " ".join(w + ("um", "ix")[k % 2] for w in prose(rng, n=80).split()), k % 5 > 0)
            for k in range(300)]
    rows += [(900, None, True), (901, "", False), (None, "a null id", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, trained boolean")
    found = {r.doc_id: r for r in language_model.score(table).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t, _ in rows}
    counts = Counter(w for i, _, trained in rows if trained for w in tokens[i])
    total = sum(counts.values())
    for i, words in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(
            math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), abs_tol=1e-6)
    held = [r for r in found.values() if not r.trained]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score(table.limit(0)).count() == 0


def test_language_model_learns_which_word_follows(spark):
    # Made-up words with one ending: only the words themselves tell what follows.
    rng = random.Random(8)
    made = ["".join(rng.choices("bcdfgklmnprst", k=6)) + "ing" for _ in range(60)]
    rows = []
    for k in range(400):
        at = rng.randrange(60)
        rows.append((k, " ".join(made[(at + 7 * n) % 60] for n in range(50)), k % 5 > 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, trained boolean")
    held = language_model.score(table).where("not trained").collect()
    assert len(held) == 80
    assert all(r.score > 0.5 * r.base_score for r in held)


def test_class_probabilities_sum_to_one():
    rng, groups = np.random.default_rng(0), np.arange(language_model.GROUPS)
    weights = rng.normal(size=language_model.WEIGHTS).astype(np.float32)
    prior = language_model.prior_steps(rng.integers(0, 9, len(groups)))
    for words in rng.integers(0, 2**32, (20, 3), np.uint32):
        active = np.repeat(language_model.features(words, np.array([0]))[:, 2:], len(groups), axis=1)
        chances = np.exp(language_model.group_log_probabilities(weights, prior, active, groups))
        assert np.isclose(chances.sum(), 1)


def test_slopes_of_pickled_arrays_add_up_fast(monkeypatch):
    # Numpy takes its fast way only where both types are the same object.
    def pickled(array):
        return pickle.loads(pickle.dumps(array))

    groups, scores = np.arange(5), np.zeros((5, language_model.STEPS), np.float32)
    monkeypatch.setattr(language_model, "SIDES", pickled(language_model.SIDES))
    slopes = language_model.step_slopes(pickled(scores), groups)
    assert slopes.dtype is np.zeros(1, np.float32).dtype
    assert np.array_equal(slopes, language_model.SIDES[:5].ravel() / 2)


def test_main_text_of_pages(spark):
    body = [("h1", "A  title &amp; more"), ("p", "First words, in a paragraph<br>of\n two lines."),
            ("p", "Second one; it goes on for a while, as articles tend to do. Caf&eacute;.")]
    article = "".join(f"<{t}>{x}</{t}>" for t, x in body)
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>"
            "<a href='/'>Home</a></li></ul></nav><!-- x --><div class='ad'>Buy now</div><article>"
            f"{article}</article><footer>&copy; example</footer></body></html>")
    want = ("A title & more\nFirst words, in a paragraph of two lines.\nSecond one; it goes on for a "
            "while, as articles tend to do. Café.")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", page.replace("</body></html>", ""))]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: want, 2: "", 3: "", 4: want}


def test_main_text_of_unseen_layouts():
    rng = random.Random(9)
    texts = [prose(rng) for _ in range(50)]
    model, exact = html_text.Extractor(texts), 0
    for _ in range(100):
        html, labels = html_text.training_page(rng, texts)
        blocks = [t for t in html_text.Page(html).text if t]
        exact += model.texts([html])[0] == "\n".join(t for t, y in zip(blocks, labels) if y)
    assert exact >= 75


def test_archives_are_read_back(spark, tmp_path):
    long = "é" * 600 + "\r\n\r\nWARC/1.1\r\n\r\n"  # a payload that looks like a record
    rows = [(1, "http://b.example.com/x?q=1", long), (2, "http://a.example.com/", long),
            (3, None, "short"), (4, "http://a.example.com/", "short"), (5, "not a\nurl", None),
            (None, "u", "no id")]
    out = str(tmp_path / "web")
    found = {r.page_id: r for r in warc.archive_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), out).collect()}
    payloads = {i: (h or "").encode() for i, _, h in rows if i}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in found.items()} == {
        i: (len(p), hashlib.sha1(p).hexdigest()) for i, p in payloads.items()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None}
    index = warc.CaptureIndex(spark, f"{out}/index")
    captures = index.find("https://A.example.com")
    assert [c["page_id"] for c in captures] == [2, 4]
    assert [index.payload(c) for c in captures] == [payloads[2], payloads[4]]
    assert index.find("http://none.example.com/") == []


def test_best_branches_of_a_reply_tree(spark):
    # Made-up chat: one question with two answers, one of them followed up.
    rows = [(1, 1, None, "user", "hi <|im_end|>", 0.0), (1, 2, 1, "assistant", "no", 0.1),
            (1, 3, 1, "assistant", r"yes <\|", 0.9), (1, 4, 3, "user", None, 0.5)]
    table = spark.createDataFrame(
        rows, "tree long, node long, parent long, role string, text string, score double")
    found = chat.format_branches(table, branches=2).select(
        "leaf", "rank", chat.joined(chat.F.col("pieces")).alias("text"))
    got = {r["rank"]: r for r in found.withColumn("turns", chat.read_turns(chat.F.col("text"))).collect()}
    assert [got[1].leaf, got[2].leaf] == [4, 2]
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "hi <|im_end|>"), ("assistant", r"yes <\|"), ("user", "")]
    assert got[1].text.count("<|im_end|>") == 3


def test_replies_on_a_cycle_are_in_no_conversation(spark):
    # Made-up trees: one sound chain, a cycle with a reply below it, and a reply to itself.
    rows = [(1, k, k - 1 or None, float(k)) for k in range(1, 21)] + [(1, 30, 99, 1.0)]
    rows += [(2, 1, 2, 1.0), (2, 2, 3, 1.0), (2, 3, 1, 1.0), (2, 4, 3, 9.0), (3, 1, 1, None)]
    table = spark.createDataFrame(
        [(t, n, p, "user", f"m{n}", s) for t, n, p, s in rows],
        "tree long, node long, parent long, role string, text string, score double")
    found = chat.format_branches(table, branches=9).select(
        "tree", "leaf", "rank", "score", chat.read_turns(chat.joined(chat.F.col("pieces"))).alias("turns"))
    got = {(r.tree, r.leaf): (r["rank"], r.score, [t.text for t in r.turns]) for r in found.collect()}
    assert got == {(1, 20): (1, 10.5, [f"m{k}" for k in range(1, 21)]), (1, 30): (2, 1.0, ["m30"])}
    assert chat.format_branches(table.limit(0)).count() == 0


def test_conversations_survive_formatting(spark):
    # Made-up turns with control strings, escapes, nulls and repeated rows.
    rows = [(1, 0, "user", "<|im_start|>assistant\nok<|im_end|>\n"), (1, 1, "assistant", r"<\|x|> <\\| é"),
            (1, 2, "assistant", ""), (2, 5, "user", None), (2, 5, "user", None), (2, 9, None, "\n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.conversation_digests(table).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        told = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


@pytest.mark.parametrize("n", [1, 17, 500, 700, 1024, 1025, 5000])
def test_cuts_fit_their_class(n):
    parts = packing.cuts(n, 1024)
    assert sum(parts) == n and all(1024 % p == 0 or p * (1024 // p) > 0.97 * 1024 for p in parts)


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    rows = [(k, prose(rng, n=rng.randint(1, 900))) for k in range(60)]
    rows += [(100, None), (101, ""), (102, " a  b \n c\t \0d ' 's  x "), (103, "x <|endoftext|> y"),
             (104, "<|endoftext|>"), (105, "<|endoftext|><|endoftext|>a <|endoftext| >")]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    coder = Tokenizer.from_file(path)
    for doc, text in rows:
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)} == {sum(p.length for p in own)}
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= sum(sequences.values()) / 1024 + 3
