"""Medians of groups of any size.

The exact median sorts nothing in one place.  Values are first counted in narrow
steps, which tells the step that holds a group's middle ranks.  Only the values
of that step go on; those below and above it go on as two counts.  What is left
is ordered by range over all tasks.  Totals per group and slice of that order
tell which slice holds the middle ranks, and only there a running count finds the
values.  A task holds one slice, never a whole large group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrortrade.sources.store import stored


#: Steps that values are first counted in, for each unit of their logarithm: one step is about 3 % wide.
STEPS = 32


def _values(rows: DataFrame, keys: list[str], value_cols: list[str], names: list[str]) -> DataFrame:
    """One row per group and value that is not NULL."""
    rows = rows.select(*keys, *[F.col(c).cast("double").alias(m) for c, m in zip(value_cols, names)])
    return rows.unpivot(keys, names, "measure", "value").where(F.col("value").isNotNull())


def value_counts(rows: DataFrame, keys: list[str], value_cols: list[str], names: list[str] | None = None) -> DataFrame:
    """How often each group has each value: ``keys``, ``measure`` (from ``names``), ``value``, ``copies``; NULLs do not count.

    Counts of separate sets of rows add up to those of all rows, so they can be kept and updated.
    """
    names = names or value_cols
    return _values(rows, keys, value_cols, names).groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("copies"))


def grouped_median(
    rows: DataFrame,
    keys: list[str],
    value_cols: list[str],
    out_cols: list[str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with the exact median of each value column.

    ``out_cols`` names the median columns (default: the value column names) and
    ``slices`` sets how many tasks share the order (default: the session's
    shuffle partitions).  Groups whose values are all NULL in every column are
    absent; join the result back with a left join to keep them.  Keys may be NULL.
    ``rows`` are read twice, so callers should pass a stored table.
    """
    measures = [f"m{i}" for i in range(len(value_cols))]
    values = _values(rows, keys, value_cols, measures).withColumn("copies", F.lit(1).cast("long"))
    return median_of_counts(values, keys, measures, out_cols or value_cols, slices)


def _step() -> Column:
    """The step that ``value`` lies in: a whole number that never falls as the value rises; NaN lies in the highest."""
    value = F.col("value")
    size = F.floor((F.least(F.log(F.abs(value)), F.lit(1000.0)) + 800) * STEPS)  # above 0 for the smallest number too
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size).cast("int")


def near_middle(counted: DataFrame, group: list[str]) -> DataFrame:
    """Counts with the same medians as ``counted``, but few rows per group.

    Values in the steps of the middle ranks stay as they are.  All others of a
    group become one count of -Infinity and one of Infinity.
    """
    placed, whole = counted.withColumn("step", _step()), Window.partitionBy(*group)
    middle = (
        placed.groupBy(*group, "step").agg(F.sum("copies").alias("held")).where("held > 0")
        .withColumn("n", F.sum("held").over(whole))
        .withColumn("before", F.sum("held").over(whole.orderBy("step")) - F.col("held"))
        .where("before <= n div 2 AND before + held > (n - 1) div 2")
        .groupBy(*group)
        .agg(F.min("step").alias("first"), F.max("step").alias("last"), F.min("before").alias("below"), F.min(F.expr("n - before - held")).alias("above"))
    )
    middle = stored(middle, "middle-steps")  # a known size when Spark picks the join
    near = _join_keys(placed, middle.select(*group, "first", "last"), group).where("step BETWEEN first AND last")
    near = near.groupBy(*group, "value").agg(F.sum("copies").alias("copies"))
    end = lambda value, count: F.struct(F.lit(value).alias("value"), F.col(count).alias("copies"))
    ends = middle.select(*group, F.inline(F.array(end(-math.inf, "below"), end(math.inf, "above"))))
    return near.unionByName(ends).where("copies > 0")


def median_of_counts(counted: DataFrame, keys: list[str], measures: list[str], out_cols: list[str], slices: int | None = None) -> DataFrame:
    """The medians of :func:`grouped_median` from the counts of :func:`value_counts`; counts of one value add up.

    ``counted`` is read twice, so callers should pass a stored table.
    """
    group = keys + ["measure"]
    counted = near_middle(counted, group)
    order = [*group, "value"]
    ranged = counted.repartitionByRange(slices, *order) if slices else counted.repartitionByRange(*order)
    # Stored, so that a value stays in its slice however often the rows are read.
    ranged = stored(ranged.withColumn("slice", F.spark_partition_id()), "ordered-values")

    whole = Window.partitionBy(*group)
    middle = (
        ranged.groupBy(*group, "slice")
        .agg(F.sum("copies").alias("held"))
        .withColumn("n", F.sum("held").over(whole))
        .withColumn("before", F.sum("held").over(whole.orderBy("slice")) - F.col("held"))
        .withColumns({"lo": F.expr("(n - 1) div 2"), "hi": F.expr("n div 2")})
        .where("before <= hi AND before + held > lo")
        .select(*group, "slice", "before", "lo", "hi")
    )
    running = F.sum("copies").over(Window.partitionBy(*group, "slice").orderBy("value"))
    placed = _join_keys(ranged, middle, [*group, "slice"]).withColumn("after", F.col("before") + running)
    holds = lambda rank: (F.col("after") - F.col("copies") <= F.col(rank)) & (F.col(rank) < F.col("after"))
    picked = placed.groupBy(*group).agg(*[F.max(F.when(holds(r), F.col("value"))).alias(f"v_{r}") for r in ("lo", "hi")])
    median = F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo")).otherwise((F.col("v_lo") + F.col("v_hi")) / 2)
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure") == m, median)).alias(o) for m, o in zip(measures, out_cols)]
    )


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL-safe equality, keeping one copy of the keys.

    Group keys may hold NULLs (a missing product code is a group of its own),
    and such a group must take the same path as any other.
    """
    lhs, rhs = left.alias("_l"), right.alias("_r")
    joined = lhs.join(rhs, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys], how)
    if how in ("left_semi", "left_anti"):
        return joined
    others = [c for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in others])


def approx_grouped_median(rows: DataFrame, keys: list[str], value_col: str, out_col: str,
                          rank_error: float = 0.01) -> DataFrame:
    """One row per group of ``keys``: ``n`` and an approximate median of ``value_col``.

    The median is a value of the group whose rank lies within
    ``ceil(rank_error * n)`` of rank ``n / 2``.  NULLs are ignored; +Inf is
    the largest value.  Spark's quantile sketch is asked for ten times the
    stated accuracy; it is mergeable and its size depends only on that
    accuracy, so the aggregate combines map-side and a hot group needs no more
    memory than a small one.
    """
    accuracy = int(math.ceil(10 / rank_error))
    values = rows.where(F.col(value_col).isNotNull())
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value_col).cast("double"), 0.5, accuracy).alias(out_col),
    )
