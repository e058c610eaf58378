"""Profiles of the integer table ``digit_pairs`` (pair_id, a, b) and the
two bags of ``digit_bags`` (bag, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import columns as P
from rivulet.operators import distribution as D
from rivulet.operators import setops, stats
from rivulet.sources.tables import read_table

# Count, distinct values, sum, mean, population deviation and extremes of a.
DIGIT_PROFILE_SQL = """
SELECT count(*)::BIGINT AS n, count(DISTINCT a)::BIGINT AS distinct_values,
       coalesce(sum(a), 0)::BIGINT AS total, avg(a) AS mean, stddev_pop(a) AS stdev_pop,
       min(a)::BIGINT AS min, max(a)::BIGINT AS max
FROM digit_pairs
"""

# Mean, minimum and maximum of b per value of a.
PAIR_FRAME_REPORT_SQL = """
SELECT a, avg(b) AS mean_b, min(b) AS min_b, max(b) AS max_b FROM digit_pairs GROUP BY a
"""

# Difference a - b and its positive-sign flag per pair.
PAIR_DIFFERENCE_FLAGS_SQL = """
SELECT pair_id, a, b, a - b AS c, (a - b) > 0 AS flag FROM digit_pairs
"""

# Square of a per pair.
SQUARED_DIGITS_SQL = "SELECT pair_id, a, a * a AS a_squared FROM digit_pairs"

# Pairs whose a is even.
EVEN_DIGITS_SQL = "SELECT pair_id, a FROM digit_pairs WHERE a % 2 = 0"

# Occurrences of each value of a.
DIGIT_OCCURRENCE_COUNTS_SQL = "SELECT a, count(*)::BIGINT AS count FROM digit_pairs GROUP BY a"

# Distinct values of a.
DISTINCT_DIGITS_SQL = "SELECT DISTINCT a FROM digit_pairs"

# Every value of the left and right bags, repeats kept.
DIGIT_BAG_UNION_SQL = "SELECT value FROM digit_bags WHERE bag IN ('left', 'right')"


def digit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_pairs", ["pair_id", "a", "b"])


def digit_profile(spark: SparkSession, data_dir: str, column: str = "a") -> DataFrame:
    """One-row profile: n, distinct_values, total, mean, stdev_pop, min, max."""
    return stats.summary_stats(digit_pairs(spark, data_dir).select(column), column)


def pair_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum of b per value of a."""
    return stats.grouped_stats(digit_pairs(spark, data_dir).select("a", "b"), "a", "b")


def pair_difference_flags(spark: SparkSession, data_dir: str, sign: str = "positive") -> DataFrame:
    """Each pair with c = a - b and a sign flag on c."""
    df = P.with_difference(digit_pairs(spark, data_dir), "a", "b", "c")
    return P.with_sign_flag(df, "c", "flag", sign)


def squared_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's a and its square as a 64-bit integer."""
    return P.square(digit_pairs(spark, data_dir).select("pair_id", "a"), "a", "a_squared")


def even_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose a is even."""
    return P.filter_even(digit_pairs(spark, data_dir).select("pair_id", "a"), "a")


def digit_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of a occurs."""
    return stats.count_rows(digit_pairs(spark, data_dir).select("a"), ["a"])


def distinct_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct values of a."""
    return stats.distinct_values(digit_pairs(spark, data_dir), "a")


def digit_bag_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the left and right bags."""
    bags = read_table(spark, data_dir, "digit_bags", ["bag", "value"])
    left = bags.filter(F.col("bag") == "left").select("value")
    right = bags.filter(F.col("bag") == "right").select("value")
    return setops.union_all(left, right)


def partition_row_counts(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Rows per partition after spreading digit_pairs over ``partitions``."""
    return D.partition_profile(digit_pairs(spark, data_dir).select("pair_id"), partitions)


def redistribute_rows(spark: SparkSession, data_dir: str, n: int = 10,
                      strategy: str = "random", key: str = "a") -> DataFrame:
    """Every pair with the partition it was assigned to."""
    return D.distribute(digit_pairs(spark, data_dir), n, strategy, key=key, id_col="pair_id")
