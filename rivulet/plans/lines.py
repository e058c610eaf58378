"""Line-stream metrics over the socket capture ``socket_lines`` (port, ts, line).

Port 9999 carries log and prose lines, port 9998 one integer per line.
The streaming queries read the capture as a file stream, run it to the end
of the available input under a checkpoint, and return the final table;
pass ``checkpoint`` and ``output`` folders to resume an earlier run.  With
``interval`` they run until stopped; ``source`` goes to
:func:`read_line_stream` and may name a socket's ``host`` or a ``text_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import lines as L
from rivulet.sources.lines import read_line_stream
from rivulet.sources.tables import read_table
from rivulet.operators.windows import bound_lateness, slide_panes
from rivulet.streaming.runner import appended_table, complete_table, every, update_table

_WINDOWS_CTE = """
WITH l AS (SELECT ts, line FROM socket_lines WHERE port = {port}),
lw AS (SELECT *, unnest(range(5)) AS k FROM l),
sw AS (SELECT to_timestamp((floor(epoch_us(ts) / 2000000)::BIGINT - k) * 2) AS window_start, *
       FROM lw)
"""

# Tumbling 10-second word counts of port 9999, empty tokens included.
TUMBLING_WORD_COUNTS_SQL = """
WITH t AS (SELECT to_timestamp(floor(epoch_us(ts) / 10000000)::BIGINT * 10) AS window_start,
                  unnest(string_split(line, ' ')) AS word
           FROM socket_lines WHERE port = 9999)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*)::BIGINT AS count
FROM t GROUP BY ALL
"""

# Totals per word since the start of port 9999.
RUNNING_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM socket_lines WHERE port = 9999)
GROUP BY word
"""

# Lines per 10-second window sliding every 2 seconds (port 9999).
SLIDING_LINE_COUNTS_SQL = _WINDOWS_CTE.format(port=9999) + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS count
FROM sw GROUP BY window_start
"""

# Sum and count of integer lines per sliding window (port 9998).
SLIDING_NUMBER_SUMS_SQL = _WINDOWS_CTE.format(port=9998) + """
, nums AS (SELECT window_start, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                  AS t FROM sw)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
       sum(TRY_CAST(t AS BIGINT))::BIGINT AS total, count(*)::BIGINT AS lines
FROM nums WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
GROUP BY window_start
"""

# Count of each token containing ERROR per sliding window (port 9999).
SLIDING_ERROR_TOKEN_COUNTS_SQL = _WINDOWS_CTE.format(port=9999) + """
, toks AS (SELECT window_start, unnest(string_split(line, ' ')) AS word FROM sw)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*)::BIGINT AS count
FROM toks WHERE contains(word, 'ERROR') GROUP BY ALL
"""

# Gap-free sliding line counts between the first and last non-empty window.
SLIDING_LINE_COUNTS_DENSE_SQL = _WINDOWS_CTE.format(port=9999) + """
, sparse AS (SELECT window_start, count(*) AS count FROM sw GROUP BY window_start)
, grid AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 2 SECOND))
                  AS window_start FROM sparse)
SELECT g.window_start, g.window_start + INTERVAL 10 SECOND AS window_end,
       coalesce(s.count, 0)::BIGINT AS count
FROM grid g LEFT JOIN sparse s USING (window_start)
"""

# Per ERROR token, every window from its first occurrence to the port's last window.
SLIDING_ERROR_TOKEN_COUNTS_DENSE_SQL = _WINDOWS_CTE.format(port=9999) + """
, toks AS (SELECT window_start, unnest(string_split(line, ' ')) AS word FROM sw)
, sparse AS (SELECT window_start, word, count(*) AS count FROM toks
             WHERE contains(word, 'ERROR') GROUP BY ALL)
, last AS (SELECT to_timestamp(floor(epoch_us(max(ts)) / 2000000)::BIGINT * 2) AS last FROM l)
, grid AS (SELECT word, unnest(generate_series(min(window_start), (SELECT last FROM last),
                                               INTERVAL 2 SECOND)) AS window_start
           FROM sparse GROUP BY word)
SELECT g.window_start, g.window_start + INTERVAL 10 SECOND AS window_end, g.word,
       coalesce(s.count, 0)::BIGINT AS count
FROM grid g LEFT JOIN sparse s USING (word, window_start)
"""


def port_lines(spark: SparkSession, data_dir: str, port: int) -> DataFrame:
    lines = read_table(spark, data_dir, "socket_lines", ["port", "ts", "line"])
    return lines.filter(F.col("port") == port).select("ts", "line")


def _stream(spark: SparkSession, data_dir: str, port: int, lateness: str | None = None, **source) -> DataFrame:
    lines = read_line_stream(spark, capture_dir=data_dir, port=port, **source)
    return bound_lateness(lines, "ts", lateness) if lateness else lines


def _windowed_result(spark: SparkSession, job: str, agg: DataFrame, lateness: str | None,
                     checkpoint: str | None, output: str | None, interval: str | None,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Update mode without a lateness bound: every window is kept in the state and
    written whenever it changes, exact for any arrival order.  With one, append
    mode: each window is written once when the watermark passes its end and its
    state is dropped."""
    if lateness:
        return appended_table(spark, job, agg, checkpoint, output, every(interval))
    return update_table(spark, job, agg, ["window_start", *keys], checkpoint, output, trigger=every(interval))


def _sliding_result(spark: SparkSession, job: str, panes: DataFrame, lateness: str | None,
                    checkpoint: str | None, output: str | None, interval: str | None,
                    keys: Sequence[str] = ()) -> DataFrame:
    """The same for sliding windows.  Without a lateness bound the stream keeps and
    writes panes; they are added up to windows here, when the table is read."""
    if lateness:
        return _windowed_result(spark, job, slide_panes(panes, L.SIZE, L.SLIDE, keys), lateness, checkpoint, output, interval)
    kept = update_table(spark, job, panes, ["pane", *keys], checkpoint, output, trigger=every(interval))
    return slide_panes(kept, L.SIZE, L.SLIDE, keys)


def tumbling_word_counts(spark: SparkSession, data_dir: str, port: int = 9999,
                         checkpoint: str | None = None, output: str | None = None,
                         lateness: str | None = None,
                         interval: str | None = None, **source) -> DataFrame:
    """Word counts per 10-second tumbling window of the line stream."""
    agg = L.tumbling_word_counts(_stream(spark, data_dir, port, lateness, **source))
    return _windowed_result(spark, "tumbling_word_counts", agg, lateness, checkpoint, output, interval, ["word"])


def running_word_counts(spark: SparkSession, data_dir: str, port: int = 9999,
                        checkpoint: str | None = None, output: str | None = None,
                        interval: str | None = None, **source) -> DataFrame:
    """Occurrences of every word since the start of the line stream."""
    return running_word_totals(spark, _stream(spark, data_dir, port, **source), checkpoint, output, interval)


def running_word_totals(spark: SparkSession, lines: DataFrame, checkpoint: str | None = None,
                        output: str | None = None, interval: str | None = None) -> DataFrame:
    """Run the word totals of a ``(ts, line)`` stream to the end of its input.

    With the same ``checkpoint`` and ``output`` a later call resumes: rows
    that arrived in between are read once, totals carry on from the state
    store, and a batch replayed after a crash rewrites its own folder.
    """
    agg = L.running_word_counts(lines)
    return complete_table(spark, "running_word_counts", agg, checkpoint, output, every(interval))


def sliding_line_counts(spark: SparkSession, data_dir: str, port: int = 9999,
                        checkpoint: str | None = None, output: str | None = None,
                        lateness: str | None = None,
                        interval: str | None = None, **source) -> DataFrame:
    """Lines per 10-second window sliding every 2 seconds."""
    panes = L.line_panes(_stream(spark, data_dir, port, lateness, **source))
    return _sliding_result(spark, "sliding_line_counts", panes, lateness, checkpoint, output, interval)


def sliding_number_sums(spark: SparkSession, data_dir: str, port: int = 9998,
                        checkpoint: str | None = None, output: str | None = None,
                        lateness: str | None = None,
                        interval: str | None = None, **source) -> DataFrame:
    """Sum of integer lines per sliding window; other lines are skipped."""
    panes = L.number_panes(_stream(spark, data_dir, port, lateness, **source))
    return _sliding_result(spark, "sliding_number_sums", panes, lateness, checkpoint, output, interval)


def sliding_error_token_counts(spark: SparkSession, data_dir: str, port: int = 9999,
                               needle: str = "ERROR", checkpoint: str | None = None,
                               output: str | None = None, lateness: str | None = None,
                               interval: str | None = None, **source) -> DataFrame:
    """Count of each distinct token containing the needle per sliding window."""
    panes = L.token_panes(_stream(spark, data_dir, port, lateness, **source), needle)
    return _sliding_result(spark, "sliding_error_token_counts", panes, lateness, checkpoint, output, interval, ["word"])


def sliding_line_counts_dense(spark: SparkSession, data_dir: str, port: int = 9999) -> DataFrame:
    """Sliding line counts as a gap-free series with zeros."""
    return L.dense_line_counts(port_lines(spark, data_dir, port))


def sliding_error_token_counts_dense(spark: SparkSession, data_dir: str, port: int = 9999,
                                     needle: str = "ERROR") -> DataFrame:
    """Sliding ERROR-token counts where a token, once seen, reports zeros later."""
    return L.dense_token_counts(port_lines(spark, data_dir, port), needle)


# Runs of lines containing ERROR, each less than ten seconds after the one before.
ERROR_INCIDENTS_SQL = """
WITH e AS (SELECT ts, [t for t in string_split(line, ' ') if contains(t, 'ERROR')] AS found
           FROM socket_lines WHERE port = 9999 AND contains(line, 'ERROR')),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (ORDER BY ts) >= INTERVAL 10 SECOND, true)::INT AS starts FROM e),
i AS (SELECT *, sum(starts) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM g)
SELECT min(ts) AS first_error, max(ts) AS last_error, count(*)::BIGINT AS error_lines,
       list_sort(list_distinct(flatten(list(found)))) AS tokens
FROM i GROUP BY incident
"""


def error_incidents(spark: SparkSession, data_dir: str, port: int = 9999, needle: str = "ERROR",
                    quiet: str = "10 seconds", checkpoint: str | None = None, output: str | None = None,
                    interval: str | None = None, **source) -> DataFrame:
    """Error lines grouped into incidents, so that one outage shows as one alert.

    The stream keeps a summary per stretch of ``quiet``; incidents are joined
    from the summaries, so late lines and restarts never split one.
    """
    stretches = L.error_stretches(_stream(spark, data_dir, port, **source), needle, quiet)
    return L.incidents(update_table(spark, "error_incidents", stretches, ["stretch"], checkpoint, output,
                                    trigger=every(interval)), quiet)
