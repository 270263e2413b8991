"""Token counts of texts, by a tokenizer compiled into a finite-state transducer.

The transducer reads a text character by character.  Each transition says by how much the
text's number of tokens changes, so a text is counted without building its tokens.  A long
text is cut into parts.  Each part is summed up in a map, from every state it may be entered
in to the state it is left in and the tokens counted between, and the maps of neighbouring
parts are composed until one is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.scratch import Scratch

#: How the vocabulary writes a space; the same character in a text means a space too.
SPACE = "▁"
#: Characters of a part of a long text.
PART = 1 << 15
#: Characters before a part from which the states it may be entered in are derived.
LOOKBACK = 64
#: Neighbouring parts composed at a time.  A text has fewer than 2^31 characters, so two
#: rounds leave one map of each text.
COMPOSED = 256
#: States, words and token pairs that a worker remembers, of each kind.
REMEMBERED = 500_000
#: Longest word remembered, in characters.
WORD = 40

MOVES = "array<struct<entered: string, left: string, tokens: bigint>>"
#: What the state at the start of a text holds: no token can reach back from here.
START = (("", None, 0),)


class Memo(dict):
    """Remembered values of a function; emptied when full, which costs time only.

    Values of very long words are not kept.
    """

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self.function(key)
        if len(key) <= WORD:
            self[key] = value
        return value


class State(dict):
    """Transitions of one state: character to next state and change in the number of tokens."""

    __slots__ = ("holds", "transducer")

    def __init__(self, holds: tuple, transducer: Transducer):
        self.holds, self.transducer = holds, transducer

    def __missing__(self, character: str) -> tuple[State, int]:
        holds, change = self.transducer.move(self.holds, character)
        move = self[character] = self.transducer.state(holds), change
        return move


class Transducer:
    """Counting transducer of a byte-pair vocabulary with a byte fallback.

    Pairs of neighbouring tokens are merged from the best score down, the leftmost first.  So
    the tokens of a text are the one sequence in which no two neighbours would merge
    differently on their own.  The last token of a text is then found from the last tokens of
    its beginnings, and a state holds just those that can still matter: each ending of the text
    that begins a token, with the last token before it and the tokens counted up to there,
    relative to the text's count.

    There are finitely many states.  They are compiled when a text first needs them.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        if not any(map(library.is_byte, ids)) or library.normalize(" AÅﬁ  b ") != \
                " AÅﬁ  b ".replace(" ", SPACE).join((SPACE, "")):
            raise ValueError("the vocabulary must fall back to bytes and leave texts as they are")
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in ids if not (
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.beginnings = {piece[:n] for piece in self.scores for n in range(1, len(piece) + 1)}
        self.neighbours = {piece[n:n + 2] for piece in self.scores for n in range(len(piece) - 1)}
        self.apart = Memo(self._apart)
        self.start = State(START, self)
        self.states: dict[tuple, State] = {}
        self.words = Memo(lambda word: self.run(self.start, word)[1])
        # Nothing merges across a space that follows a word, nor across a line feed that no
        # token holds, so what lies between them is counted apart.
        breaks = SPACE if any("\n" in piece for piece in self.scores) else SPACE + "\n"
        self.split = re.compile(f"(?:{SPACE}+|[{breaks}])[^{breaks}]*").findall

    def state(self, holds: tuple) -> State:
        """The one state that holds this."""
        if holds == START:
            return self.start
        if holds not in self.states:
            if len(self.states) >= REMEMBERED:
                self.states.clear()
                self.start.clear()
            self.states[holds] = State(holds, self)
        return self.states[holds]

    def tokens(self, text: str) -> list[str]:
        """Tokens of a short text, merged step by step."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _apart(self, pair: tuple) -> bool:
        """Whether ``pair`` stays as it is when its text is merged."""
        return self.tokens("".join(filter(None, pair))) == [t for t in pair if t]

    def move(self, holds: tuple, character: str) -> tuple[tuple, int]:
        """What the next state holds, and the change in the number of tokens."""
        if holds[0][0] and holds[0][0][-1] + character not in self.neighbours:
            holds = START
        for ending, last, count in holds:
            token = ending + character
            if token in self.scores and self.apart[last, token]:
                change = count + 1
                break
        else:  # no token holds the character: it becomes bytes, and nothing merges with it
            return START, len(character.encode())
        return (*((ending + character, last, count - change) for ending, last, count in holds
                  if ending + character in self.beginnings), ("", token, 0)), change

    @staticmethod
    def run(state: State, text: str) -> tuple[State, int]:
        """State after ``text``, and the change in the number of tokens."""
        total = 0
        for character in text:
            state, change = state[character]
            total += change
        return state, total

    def count(self, text: str) -> int:
        """Tokens of a text that is empty or starts with a space."""
        return sum(map(self.words.__getitem__, self.split(text)))

    def entered(self, before: str) -> list[State]:
        """States a text may be in after ``before``, whatever came earlier."""
        if not before:
            return [self.start]
        for k in range(len(before) - 1, 0, -1):
            if before[k - 1:k + 1] not in self.neighbours:
                return [self.run(self.start, before[k:])[0]]
        ends = (self.run(self.start, before[k:])[0] for k in range(len(before)))
        return list({end.holds: end for end in ends}.values())

    def summary(self, before: str, text: str) -> list[tuple[str, str, int]]:
        """Map of a part: states it may be entered in, left in, and tokens between."""
        # From the first word that starts in the part on, all states agree.
        first = next((k for k in range(1, len(text))
                      if text[k] == SPACE and text[k - 1] != SPACE), len(text))
        last = first + len(text[first:].rstrip(SPACE).rpartition(SPACE)[0].rstrip(SPACE))
        between = self.count(text[first:last])
        moves = []
        for state in self.entered(before):
            left, head = self.run(state, text[:first])
            if first < len(text):
                left, tail = self.run(self.start, text[last:])
                head += between + tail
            moves.append((repr(state.holds), repr(left.holds), head))
        return moves


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def _spelled(text: str) -> str:
    """A text as the vocabulary spells it; a text that is not empty gets a space in front."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _count_whole(documents: DataFrame, model) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document, each counted in one go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in portions(batches):
            counts = [transducer.count(_spelled(text)) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "n_bytes", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
             "n_bytes bigint, n_tokens bigint")


def _part_maps(documents: DataFrame, model, part: int, lookback: int) -> DataFrame:
    """The maps of all parts of long texts, ``part`` by ``part``, dealt over the workers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = _spelled(batch["text"][row].as_py())
                starts = range(0, len(text), part)
                yield pa.record_batch(
                    [pa.array([batch[name][row].as_py()] * len(starts), batch[name].type)
                     for name in ("doc_id", "n_bytes", "digest")]
                    + [pa.array(range(len(starts)), pa.int64()),
                       pa.array([text[max(0, s - lookback):s] for s in starts], pa.string()),
                       pa.array([text[s:s + part] for s in starts], pa.string())],
                    names=["doc_id", "n_bytes", "digest", "part", "before", "text"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        kind = pa.list_(pa.struct([("entered", pa.string()), ("left", pa.string()),
                                   ("tokens", pa.int64())]))
        for batch in portions(batches):
            maps = [[dict(zip(("entered", "left", "tokens"), move))
                     for move in transducer.summary(before, text)]
                    for before, text in zip(batch["before"].to_pylist(), batch["text"].to_pylist())]
            yield pa.record_batch([batch[name] for name in ("doc_id", "n_bytes", "digest", "part")]
                                  + [pa.array(maps, kind)],
                                  names=["doc_id", "n_bytes", "digest", "part", "moves"])

    keys = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
            "n_bytes bigint, digest bigint, part bigint")
    return (documents.select("doc_id", "n_bytes", "digest", "text")
            .mapInArrow(cut, f"{keys}, before string, text string")
            .repartition("doc_id", "digest", "part")
            .mapInArrow(summarise, f"{keys}, moves {MOVES}"))


def _compose(maps: DataFrame) -> DataFrame:
    """One map for every ``COMPOSED`` neighbouring parts.

    A part entered in a state that its map lacks leaves the rest of the text uncounted: the
    state and the number of tokens become null.
    """
    followed = F.expr(f"""
        transform(maps[0].moves, first -> reduce(
            slice(maps, 2, size(maps)), first, (done, next) -> named_struct(
                'entered', done.entered,
                'left', get(filter(next.moves, m -> m.entered = done.left), 0).left,
                'tokens', done.tokens
                    + get(filter(next.moves, m -> m.entered = done.left), 0).tokens)))""")
    return (maps.groupBy("doc_id", "n_bytes", "digest", "copies",
                         F.floor(F.col("part") / COMPOSED).alias("_group"))
            .agg(F.sort_array(F.collect_list(F.struct("part", "moves"))).alias("maps"))
            .select("doc_id", "n_bytes", "digest", "copies", F.col("_group").alias("part"),
                    followed.cast(MOVES).alias("moves")))


def count_tokens(documents: DataFrame, model: str, part: int = PART,
                 lookback: int = LOOKBACK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``documents``.

    ``model`` is the path of a byte-pair model of ``sentencepiece`` that falls back to bytes,
    readable where the job starts.  Counts are those of that library, without added tokens.
    The names of special tokens are ordinary text.  A null or empty text has no bytes and no
    tokens.  Repeated rows are counted once each, and other columns are ignored.

    Texts of more than ``part`` characters are cut, so that several workers share them.  A
    part whose real state does not follow from the ``lookback`` characters before it makes its
    text be counted again in one go.
    """
    spark = documents.sparkSession
    with open(model, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    long = texts.where(F.length("text") > part).withColumn("digest", F.xxhash64("text"))

    # Equal rows have equal parts: one of each is composed, with the number of its copies.
    maps = _part_maps(long, shared, part, lookback).groupBy(
        "doc_id", "n_bytes", "digest", "part").agg(
        F.first("moves").alias("moves"), F.count("*").alias("copies"))
    totals = Scratch(spark, "token-counts").save(
        _compose(_compose(maps)).withColumn("n_tokens", F.col("moves")[0]["tokens"])
        .select("doc_id", "n_bytes", "digest", "copies", "n_tokens"), "long-texts")
    counted = (totals.where("n_tokens is not null")
               .select("doc_id", "n_bytes", "n_tokens", F.explode(F.expr("sequence(1, copies)")))
               .drop("col"))
    result = _count_whole(texts.where(F.length("text") <= part), shared).union(counted)
    unclear = totals.where("n_tokens is null").select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    if unclear.isEmpty():
        return result
    again = long.join(unclear, F.col("doc_id").eqNullSafe(F.col("_id"))
                      & (F.col("digest") == F.col("_digest")), "left_semi")
    return result.union(_count_whole(again, shared))
