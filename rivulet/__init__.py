"""rivulet: batch and streaming analytics on Spark DataFrames.

The library covers word statistics over text corpora, numeric profiles,
lenient parsing of delimited and JSON messages captured from a message
broker, event-time windows over line streams, taxi ride cleaning and the
ride/fare interval join, hashtag trends, bike-station change detection and
keyed-table upserts.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans, prunes and
pushes down as usual; the few stateful streaming operators use
``applyInPandasWithState``.

Sub-packages:

* ``rivulet.sources``   -- tables, text files, topic captures and sinks
* ``rivulet.functions`` -- column expressions (tokens, delimited fields, JSON)
* ``rivulet.operators`` -- relational building blocks per domain
* ``rivulet.streaming`` -- running streams to completion, sinks and state
* ``rivulet.plans``     -- end-to-end queries over a folder of tables
"""

__version__ = "0.1.0"
