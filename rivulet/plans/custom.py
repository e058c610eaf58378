"""Callers' own functions applied through the extension points.

Each query takes the function as a parameter; the defaults are small,
checkable functions: words per post, the tokens of a line, the sum of b per
a, and a running occurrence count per word.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from rivulet.functions.columns import pair_with_one
from rivulet.functions.text import tokenize
from rivulet.operators import custom as X
from rivulet.operators import posts as T
from rivulet.sources.lines import read_line_stream
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import every, update_table
from rivulet.streaming.state import update_state_by_key

# Words per post with the default function.
CUSTOM_SCALAR_MAP_SQL = """
WITH pm AS (SELECT partition, "offset", decode(value) AS v FROM post_msgs),
obj AS (SELECT * FROM pm WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
SELECT partition, "offset", text,
       len([x for x in string_split(text, ' ') if x <> ''])::INTEGER AS text_mapped
FROM (SELECT partition, "offset",
             CASE WHEN json_type(v, '$.text') = 'VARCHAR' THEN v->>'$.text' END AS text FROM obj)
"""

# Tokens of every line with the default function.
CUSTOM_FLAT_MAP_SQL = """
SELECT book, line_no, element FROM (
  SELECT book, line_no, unnest(string_split(line, ' ')) AS element FROM book_lines)
WHERE element <> ''
"""

# Sum of b per a with the default function.
CUSTOM_FOLD_BY_KEY_SQL = "SELECT a, sum(b)::BIGINT AS folded FROM digit_pairs GROUP BY a"

# Running occurrences per word with the default function.
CUSTOM_STATE_BY_KEY_SQL = """
SELECT word, count(*)::BIGINT AS state
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM socket_lines WHERE port = 9999)
GROUP BY word
"""


def count_words(text: str) -> int:
    """Number of non-empty space-separated pieces."""
    return sum(1 for piece in text.split(" ") if piece)


def split_words(line: str) -> list[str]:
    """Non-empty space-separated pieces."""
    return [piece for piece in line.split(" ") if piece]


def add_occurrences(values: list, previous) -> int:
    """Running total: previous total plus the number of new occurrences."""
    return (previous or 0) + len(values)


def custom_scalar_map(spark: SparkSession, data_dir: str, fn: Callable = count_words,
                      return_type: DataType = IntegerType()) -> DataFrame:
    """A caller's function applied to the text of every post, as a new column."""
    msgs = read_table(spark, data_dir, "post_msgs", ["value", "partition", "offset", "timestamp"])
    posts = T.parse_posts(msgs).select("partition", "offset", "text")
    return X.map_scalar(posts, "text", fn, return_type)


def custom_flat_map(spark: SparkSession, data_dir: str, fn: Callable = split_words,
                    element_type: DataType = StringType()) -> DataFrame:
    """A caller's list-valued function over every line, one row per element."""
    lines = read_table(spark, data_dir, "book_lines", ["book", "line_no", "line"])
    return X.flat_map(lines, "line", fn, element_type, keep=["book", "line_no"])


def custom_fold_by_key(spark: SparkSession, data_dir: str, fn: Callable = operator.add,
                       zero=0, value_type: DataType = LongType(), keys: Sequence[str] = ("a",),
                       window: int = 0) -> DataFrame:
    """b folded per value of a (with ``keys=()`` over all rows) with a caller's associative function.

    With ``window``, each stretch of that many pair ids is folded on its own;
    ``first_id`` is where it starts.
    """
    pairs = read_table(spark, data_dir, "digit_pairs", ["pair_id", "a", "b"])
    keys = list(keys)
    if window:
        pairs = pairs.withColumn("first_id", F.col("pair_id") - F.pmod("pair_id", F.lit(window)))
        keys.append("first_id")
    return X.fold_by_key(pairs, keys, "b", fn, zero, value_type)


def custom_state_by_key(spark: SparkSession, data_dir: str, port: int = 9999,
                        fn: Callable = add_occurrences, state_type: DataType = LongType(),
                        checkpoint: str | None = None, output: str | None = None,
                        interval: str | None = None, merge: Callable | None = None, **source) -> DataFrame:
    """Caller-defined state per word across the line stream (default: running count).

    ``merge`` joins two states of a word, so that a word in half of all lines
    is counted in parts; the running count has one.
    """
    if fn is add_occurrences:
        merge = operator.add
    lines = read_line_stream(spark, capture_dir=data_dir, port=port, **source)
    words = pair_with_one(tokenize(lines, "line", keep_empty=True), "word")
    states = update_state_by_key(words, ["word"], "one", fn, state_type, merge=merge)
    return update_table(spark, "custom_state_by_key", states, ["word"], checkpoint, output, trigger=every(interval))
