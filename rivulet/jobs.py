"""Run one query as its own submitted job.

    spark-submit --py-files rivulet.zip rivulet/jobs.py QUERY \\
        --input DATA_DIR --output OUT [--checkpoint DIR] [--param name=value ...]

or ``python -m rivulet.jobs ...`` with pyspark installed.  ``--input`` is
the folder holding the tables (``<name>.parquet``).  Batch queries write
their result to ``--output`` (Parquet).  Streaming queries keep their
state in ``--checkpoint`` (default: below ``spark.checkpoint.dir``) and
their output below ``--output``; running the same command again resumes
the stream.  Topic-reading queries take ``--bootstrap-servers`` to read a
live broker instead of the capture tables, and line streams a socket
(``--param host=``, ``--param port=``) or ``--param text_dir=``; neither then
needs ``--input``.  ``--param interval='10 seconds'`` keeps a stream running
until it is stopped.  ``--param`` also sets the reader's parameters, such as
``starting_offsets`` and ``max_offsets_per_trigger``, and ``--broker-option``
any other option of the broker source.

Special forms:

* ``corpus_word_report --text FILE ...`` reads plain text files, each file
  its own corpus named by its file name;
* ``tracked_post_capture`` and ``station_snapshot_landing`` publish their
  messages to ``--publish-topic`` (with ``--bootstrap-servers``) or to the
  ``--output`` folder as ``key, value`` messages;
* ``trip_ledger`` writes the ride messages that belong to no trip to
  ``<output>-unusable``, or to the folder named by ``--param unusable=``;
* ``keyed_table_upsert`` writes the merged table as a new version
  ``<output>/version=<n>`` and never writes inside its input.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rivulet.plans import archive, corpus, custom, digits, keyed, lines, posts, rides, stations, trips
from rivulet.session import build_session
from rivulet.sources.sinks import publish, write_new_version, write_result
from rivulet.sources.lines import read_line_stream
from rivulet.sources.text import read_text
from rivulet.sources.topics import read_topic

JOBS = {
    fn.__name__: fn for fn in [
        corpus.corpus_word_report, corpus.corpus_word_counts, corpus.corpus_size_summary,
        corpus.word_probabilities, corpus.corpus_pair_comparison, corpus.corpus_first_lines,
        corpus.top_words_all_books, corpus.approx_vocabulary_size,
        digits.digit_profile, digits.pair_frame_report, digits.pair_difference_flags,
        digits.squared_digits, digits.even_digits, digits.digit_occurrence_counts,
        digits.distinct_digits, digits.digit_bag_union, digits.partition_row_counts,
        digits.redistribute_rows,
        rides.parsed_rides, rides.parsed_fares, rides.ride_message_rejects,
        rides.fare_message_rejects, rides.finished_rides_in_box, rides.ride_fare_matches,
        rides.unmatched_finished_rides, rides.driver_fare_totals,
        rides.driver_hourly_finished_rides, rides.late_ride_messages,
        rides.finished_rides_per_driver, rides.ride_fare_match_stream,
        rides.ride_duration_profile, rides.fare_payment_mix, stations.station_status_changes,
        trips.trip_ledger, trips.ride_demand_map, trips.driver_shifts, trips.route_quotes,
        trips.ride_fare_estimates, stations.station_forecast, stations.station_full_spells,
        stations.station_occupancy_hours, keyed.keyed_table_history, corpus.book_key_terms,
        posts.hashtag_companions, posts.hashtag_topics, rides.driver_idle_gaps,
        rides.driver_tip_rate, rides.fare_reconciliation, posts.hashtag_first_seen,
        posts.parsed_posts, posts.top_hashtags_per_minute, posts.tracked_post_capture,
        posts.hashtag_minute_trends,
        stations.parsed_station_readings, stations.station_stand_deltas,
        stations.station_latest_stands, stations.station_bike_flows,
        stations.contract_stand_totals, stations.station_snapshot_landing,
        stations.snapshot_station_counts, stations.station_stand_changes,
        keyed.keyed_table_upsert, keyed.keyed_table_upsert_stream,
        lines.tumbling_word_counts, lines.running_word_counts, lines.sliding_line_counts,
        lines.sliding_line_counts_dense, lines.sliding_number_sums,
        lines.sliding_error_token_counts, lines.sliding_error_token_counts_dense,
        custom.custom_scalar_map, custom.custom_flat_map, custom.custom_fold_by_key,
        custom.custom_state_by_key, lines.error_incidents, archive.topic_archive,
    ]
}

_PUBLISHERS = {"tracked_post_capture": "value", "station_snapshot_landing": "message"}


def _params(pairs: list[str], fn) -> dict:
    accepted = dict(inspect.signature(fn).parameters)
    if "source" in accepted:
        for reader in (read_topic, read_line_stream):
            accepted = {**inspect.signature(reader).parameters, **accepted}
    out = {}
    for pair in pairs:
        name, _, raw = pair.partition("=")
        if name not in accepted:
            raise SystemExit(f"{fn.__name__} takes no parameter {name!r}")
        default = accepted[name].default
        if isinstance(default, bool):
            out[name] = raw.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(raw)
        elif isinstance(default, float):
            out[name] = float(raw)
        elif isinstance(default, tuple):
            out[name] = tuple(raw.split(","))
        else:
            out[name] = raw
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=sorted(JOBS))
    parser.add_argument("--input", help="folder holding <table>.parquet files")
    parser.add_argument("--text", nargs="*", help="text files (corpus_word_report only)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint")
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--broker-option", action="append", default=[], help="name=value")
    parser.add_argument("--publish-topic")
    parser.add_argument("--mode", default="errorifexists", help="save mode for batch output")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    args = parser.parse_args(argv)

    spark = build_session(f"rivulet-{args.query}")
    fn = JOBS[args.query]
    kwargs = _params(args.param, fn)
    accepted = inspect.signature(fn).parameters

    if args.query == "corpus_word_report" and args.text:
        result = corpus.word_report(read_text(spark, args.text), kwargs.get("k", 10))
        write_result(result, args.output, mode=args.mode)
        return
    live = args.bootstrap_servers or "host" in kwargs or "text_dir" in kwargs
    if not args.input and not ("source" in accepted and live):
        raise SystemExit("--input is required")
    if "checkpoint" in accepted:
        kwargs["checkpoint"] = args.checkpoint
    if "checkpoint" in accepted and "output" in accepted:
        kwargs["output"] = f"{args.output.rstrip('/')}/stream"
    if "source" in accepted and args.bootstrap_servers:
        kwargs["bootstrap_servers"] = args.bootstrap_servers
        kwargs["options"] = dict(option.split("=", 1) for option in args.broker_option)
    if args.query == "trip_ledger":
        kwargs.setdefault("unusable", f"{args.output.rstrip('/')}-unusable")
    if args.query == "keyed_table_upsert_stream":
        kwargs["table_root"] = args.output
    result = fn(spark, args.input, **kwargs)

    if args.query in _PUBLISHERS:
        publish(result, value=_PUBLISHERS[args.query], bootstrap_servers=args.bootstrap_servers,
                topic=args.publish_topic, path=None if args.publish_topic else args.output,
                mode=args.mode)
    elif args.query == "keyed_table_upsert":
        write_new_version(spark, result, args.output, inputs=[args.input])
    elif "checkpoint" in accepted or args.query == "keyed_table_upsert_stream":
        pass  # the stream already wrote its output below --output
    else:
        write_result(result, args.output, mode=args.mode)


if __name__ == "__main__":
    main(sys.argv[1:])
