"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all normalised benchmark items is built once and sent to the
executors.  Every document streams through it word by word; the automaton's
state gives, at each word, the longest benchmark passage that ends there.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import documents
from rivulet.session import ship_package
from rivulet.sources.tables import read_table

WINDOW = 10
OVERLAP = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
# Most benchmark words in one automaton; a larger benchmark takes several passes.
MAX_AUTOMATON_WORDS = 1_000_000

_TO_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else
                  c + 32 if 65 <= c <= 90 else 32 for c in range(256))

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class SuffixAutomaton:
    """Recognises every run of words that occurs in some item.

    ``hits[state]`` says for which word count a match ends a full window, and
    in which items: ``window`` words, or all words of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.hits: dict[int, list[tuple[int, set]]] = {}
        for name, words in items:
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size:
                    at = self._suffix(state, size)
                    marks = self.hits.setdefault(at, [])
                    same = next((m for m in marks if m[0] == size), None)
                    if same is None:
                        marks.append(same := (size, set()))
                    same[1].add(name)
        self.vocabulary = frozenset(self.next[0])
        self._spread()

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _spread(self) -> None:
        """Lets every state see the shorter windows that end wherever it does."""
        self.found: list[tuple | None] = [None] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.found[self.link[state]] or ()
            own = tuple((size, frozenset(names)) for size, names in self.hits.get(state, ()))
            self.found[state] = (*above, *own) or None
        del self.hits

    def _extend(self, last: int, word: bytes) -> int:
        following = self.next[last].get(word)
        if following is not None:
            if self.length[following] == self.length[last] + 1:
                return following
            return self._split(last, word, following)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            following = self.next[last][word]
            if self.length[following] != self.length[last] + 1:
                following = self._split(last, word, following)
            self.link[new] = following
        return new

    def _split(self, last: int, word: bytes, state: int) -> int:
        copy = self._state(dict(self.next[state]), self.link[state], self.length[last] + 1)
        self.link[state] = copy
        while last != -1 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """State and longest match length after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Spans of words covered by windows (start, end), merged, and the items hit."""
        spans: list[list[int]] = []
        names: set = set()
        following, link, lengths, found, vocabulary = (
            self.next, self.link, self.length, self.found, self.vocabulary)
        state = length = 0
        for at, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            step = following[state].get(word)
            while step is None:
                state = link[state]
                length = lengths[state]
                step = following[state].get(word)
            state, length = step, length + 1
            if marks := found[state]:
                longest = 0
                for size, items in marks:
                    if size <= length:
                        longest = max(longest, size)
                        names |= items
                if longest:
                    start = at - longest
                    while spans and spans[-1][0] >= start:
                        spans.pop()
                    if spans and spans[-1][1] >= start:
                        spans[-1][1] = at
                    else:
                        spans.append([start, at])
        return spans, names


def _item_blocks(items: DataFrame, name: str, text: str) -> Iterator[list]:
    """The benchmark, in blocks of a bounded number of words."""
    block, size = [], 0
    for row in items.select(F.col(name).cast("string"), text).toLocalIterator():
        words = benchmark_words(row[1])
        if block and size + len(words) > MAX_AUTOMATON_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def find_overlap(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, name: str = "overlap") -> DataFrame:
    """Adds column ``name``: ``n_words``, covered word ``spans`` and ``items`` of every row.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one; spans are (start, end) word positions, end exclusive.  Null
    and empty texts have no words and no spans.  Items without an id cover
    words but are not listed.  Rows pass through one after another, so the
    size of a source or a group of copies does not matter; a benchmark of more
    than ``MAX_AUTOMATON_WORDS`` words takes one pass for each such block.
    """
    spark = df.sparkSession
    ship_package(spark)
    df = df.drop(name).withColumn(name, F.lit(None).cast(OVERLAP))
    schema = df.schema
    for block in _item_blocks(items, item_id, item_text):
        automaton = spark.sparkContext.broadcast(SuffixAutomaton(block, window))

        def scan(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            matcher = automaton.value
            for batch in batches:
                at = batch.schema.get_field_index(name)
                texts = batch.column(batch.schema.get_field_index(text))
                found = []
                for body, before in zip(texts, batch.column(at), strict=True):
                    words = benchmark_words(body.as_py())
                    spans, names = matcher.scan(words)
                    if earlier := before.as_py():
                        spans = merged([[s["start"], s["end"]] for s in earlier["spans"]] + spans)
                        names = names | set(earlier["items"])
                    found.append({"n_words": len(words),
                                  "spans": [{"start": a, "end": b} for a, b in spans],
                                  "items": sorted(n for n in names if n is not None)})
                columns = batch.columns
                columns[at] = pa.array(found, batch.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        df = df.mapInArrow(scan, schema)
    return df


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in a benchmark passage, and the items concerned."""
    found = find_overlap(documents(spark, data_dir, "doc_id", "text"),
                         read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "overlap.n_words", hit.alias("n_hit"),
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def remove_overlap(df: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW,
                   max_coverage: float = 0.5) -> DataFrame:
    """``df`` with benchmark passages cut out of its texts.

    Texts of which more than ``max_coverage`` of the words lie in such
    passages go altogether.  Texts without any, null ones included, stay as
    they are.
    """
    found = find_overlap(df, items, text=text, window=window, name="_overlap")
    hit = F.aggregate("_overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = found.filter(hit <= max_coverage * F.col("_overlap.n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            spans = batch.column(batch.schema.get_field_index("_overlap")).field("spans")
            bodies = [without(body.as_py(), [(s["start"], s["end"]) for s in places.as_py()])
                      for body, places in zip(batch.column(at), spans, strict=True)]
            columns = batch.columns
            columns[at] = pa.array(bodies, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return found.mapInArrow(cut, found.schema).drop("_overlap")


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of each span and what lies between them."""
    if not spans:
        return text
    words = [m.span() for m in _WORD.finditer(text)]
    kept, upto = [], 0
    for start, end in spans:
        kept.append(text[upto:words[start][0]])
        upto = words[end - 1][1]
    return "".join([*kept, text[upto:]])
