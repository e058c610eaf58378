"""Training texts for filling in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and put
together again with the middle at the end, behind markers.  Places are counted
in characters, words or lines.  Every byte of a text gets a class that says
which of these units start there; ranks over the classes, kept in a wavelet
matrix, count the units up to any byte, and bisection on the counts finds the
two cuts.

What happens to a text depends on its key and a seed alone: four numbers are
the first 32-bit groups of the SHA-256 of ``seed:key``.  Two give the cuts, the
third decides whether the text is transformed at all, the fourth in what order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.columns import with_made
from rivulet.llm.hashing import Texts, word_bytes
from rivulet.llm.wavelet import WaveletMatrix
from rivulet.llm.words import documents

# Markers before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
# Percent of texts that are transformed, and of those that start with the suffix.
PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
# The bit by which a byte's class tells that a unit starts there.
UNITS = {"character": 1, "word": 2, "line": 4}


def unit_classes(texts: Texts) -> np.ndarray:
    """The class of every byte: the sum of the bits of all units that start there."""
    data, starts = texts.bytes, texts.bounds[:-1][np.diff(texts.bounds) > 0]
    word, line = word_bytes(data), np.zeros(len(data), bool)
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    opens[starts] = word[starts]
    line[1:] = data[:-1] == 10
    line[starts] = True
    return ((data & 0xC0 != 0x80) * np.uint8(1) + opens * np.uint8(2) + line * np.uint8(4)).astype(np.uint8)


def draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 for every key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _cut(column: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> list[pa.Array]:
    """Number of units, sizes in characters of prefix and middle, prefix, middle and suffix."""
    texts, starting = Texts(column), UNITS[unit]
    made: list[list] = [[], [], [], [], [], []]
    for low, high in texts.slabs():
        part = texts.part(low, high)
        matrix = WaveletMatrix(unit_classes(part), 3)
        begin, end = part.bounds[:-1], part.bounds[1:]
        own, characters = ([c for c in range(8) if c & bit] for bit in (starting, UNITS["character"]))
        before = matrix.count(own, begin)
        total = matrix.count(own, end) - before
        ends = np.stack([first[low:high], second[low:high]]) % (total + 1)
        # The cut after k units lies where the next unit starts.
        edges = [begin, *(np.where(k == 0, begin, matrix.find(own, before + k + 1, begin, end + 1) - 1)
                          for k in np.sort(ends, axis=0)), end]
        sizes = np.diff([matrix.count(characters, e) for e in edges[:3]], axis=0)
        body = part.bytes.tobytes()
        pieces = ([body[a:b] for a, b in zip(x.tolist(), y.tolist(), strict=True)] for x, y in pairwise(edges))
        for out, more in zip(made, (total, *sizes, *pieces), strict=True):
            out.extend(more)
    return [pa.array(m, pa.int64()) for m in made[:3]] + [pa.array(m, pa.binary()).cast(pa.string()) for m in made[3:]]


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "character", seed: int = 1,
                   percent: int = PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT,
                   markers: Sequence[str] = MARKERS) -> DataFrame:
    """Adds a struct ``fim`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text itself, for texts that are empty, hold a
    marker or are not drawn.  Null texts are empty.  An existing column ``fim``
    is replaced; rows of equal key are cut alike.
    """
    p, s, m = map(F.lit, markers)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = df.drop("fim").withColumn("_draws", F.array(*draws(key, seed)))

    def make(texts: pa.Array, numbers: pa.Array) -> list[pa.Array]:
        drawn = np.array(numbers.flatten(), np.int64).reshape(-1, 4)
        return _cut(texts, drawn[:, 0], drawn[:, 1], unit)

    parts = with_made(rows, [text, "_draws"], {"_n": "long", "_prefix_chars": "long", "_middle_chars": "long",
                                               "_prefix": "string", "_middle": "string", "_suffix": "string"}, make)
    marked = reduce(or_, (whole.contains(marker) for marker in markers))
    form = (F.when((whole == "") | marked | (F.col("_draws")[2] % 100 >= percent), "plain")
            .when(F.col("_draws")[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.col("_form") != "plain"
    output = (F.when(~cut, whole).when(F.col("_form") == "psm", F.concat(p, "_prefix", s, "_suffix", m, "_middle"))
              .otherwise(F.concat(s, "_suffix", p, "_prefix", m, "_middle")))
    return parts.withColumn("_form", form).select(
        *[f"`{c}`" for c in df.columns if c != "fim"],
        F.struct(F.col("_n").alias("n"), F.col("_form").alias("form"), F.when(cut, F.col("_prefix_chars")).alias("prefix_chars"),
                 F.when(cut, F.col("_middle_chars")).alias("middle_chars"), output.alias("output")).alias("fim"))


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text of a transformed one."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and ordered, with digests of the new text and of the one restored from it."""
    rows = fill_in_middle(documents(spark, data_dir, "doc_id", "text"))
    return rows.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       F.sha2("fim.output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))
