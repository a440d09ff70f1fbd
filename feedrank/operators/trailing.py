"""Trailing-window counts per key, computed without a hot key landing in one task.

For every distinct (key, t) of an event table the operator returns, for each window w, the
number of events of the same key with ``t - w <= t' < t`` and how many of those are flagged.

A bounded sliding frame (``rangeBetween(-w, -1)``) re-aggregates as it moves.  Instead, with
C(x) the number of events of the key before x, the count is ``C(t) - C(t - w)``: one running sum
over the key's events, with a probe row for each ``t - w`` merged in.  Events are dealt out by
key once; the probes are made after that, so they never cross the network.

A key with very many events is dealt out by time of day as well.  All windows are whole multiples
of one period (a day), so an event and its probes fall into the same slot of that period and stay
together.  Each part also gets the totals of the key's other slots, one row per slot and period,
and so its running sum is C(x) again.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.time import micros
from feedrank.schema import HOUR_MICROS
from feedrank.session import materialize

#: Events of one key that a task may take; a key with more is spread over the time of day.
CROWDED = 250_000


def crowded_keys(events: DataFrame, keys: list[str], most: int) -> DataFrame | None:
    """Keys with more than ``most`` events (few, by their definition), or None.

    A key can only be among them if its first columns alone are, so these are counted first.
    """
    found = None
    for depth in range(1, len(keys) + 1):
        held = events if found is None else events.join(F.broadcast(found), on=keys[: depth - 1], how="left_semi")
        crowded = held.groupBy(*keys[:depth]).count().where(F.col("count") > most).select(*keys[:depth])
        rows = crowded.collect()
        if not rows:
            return None
        found = events.sparkSession.createDataFrame(rows, crowded.schema)
    return found


def spread_by_slot(events: DataFrame, keys: list[str], crowded: DataFrame, width: int, slots: int) -> DataFrame:
    """Events with a ``_part``: the slot of the period for crowded keys, which also get their other slots' totals."""
    marked = events.join(F.broadcast(crowded.withColumn("_crowded", F.lit(True))), on=keys, how="left")
    marked = marked.withColumn("_slot", F.floor(F.col("_x") / F.lit(width)))
    own = F.when(F.col("_crowded"), F.pmod("_slot", F.lit(slots))).otherwise(F.lit(-1)).cast("long")
    totals = marked.where("_crowded").groupBy(*keys, "_slot").agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    totals = totals.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    others = totals.where(F.col("_part") != F.pmod("_slot", F.lit(slots))).withColumn("_x", F.col("_slot") * F.lit(width))
    columns = [*keys, "_part", "_x", "_n", "_k"]
    return marked.withColumn("_part", own).select(*columns, F.lit(True).alias("_event")).unionByName(others.select(*columns, F.lit(False).alias("_event")))


def trailing_counts(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    flag_col: str,
    windows: Mapping[str, int],
    bucket_micros: int = HOUR_MICROS,
    weight_col: str | None = None,
    most: int = CROWDED,
) -> DataFrame:
    """Counts of earlier events and flagged events per window, one row per distinct (keys, time).

    ``windows`` maps a window name to its width in microseconds.  Output columns are the keys,
    ``time_col``, and ``_views_<name>`` / ``_clicks_<name>`` for each window.  With
    ``weight_col`` (0 or 1 per row) only weighted rows are counted, while every row still
    yields an output point: a way to ask for counts at instants that are not events.  Events
    without a key or time are left out.  Keys with more than ``most`` events are spread over slots
    of about ``bucket_micros``.
    """
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    flagged = F.when(F.col(flag_col), weight).otherwise(F.lit(0).cast("long"))
    rows = events.dropna(subset=[*keys, time_col]).select(*keys, micros(time_col).alias("_x"), weight.alias("_n"), flagged.alias("_k"))
    crowded, group = crowded_keys(rows, keys, most), list(keys)
    if crowded is None:
        rows = rows.withColumn("_event", F.lit(True))
    else:
        period = gcd(*windows.values())
        width = gcd(period, bucket_micros)
        rows, group = spread_by_slot(rows, keys, crowded, width, period // width), [*keys, "_part"]
    # Each event becomes several rows below.  A set number of parts keeps Spark from merging them by the size they have before that.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = rows.repartition(parts, *group).groupBy(*group, F.col("_x").alias("_origin")).agg(
        F.sum("_n").alias("_n"), F.sum("_k").alias("_k"), F.max("_event").alias("_event")
    )

    # Per point, its data row (without a window) and one probe row per window at t - w.
    data = F.struct(F.lit(None).cast("string").alias("w"), F.lit(0).cast("long").alias("width"))
    probes = [F.struct(F.lit(name).alias("w"), F.lit(width).cast("long").alias("width")) for name, width in windows.items()]
    made = points.withColumn("_p", F.explode(F.when(F.col("_event"), F.array(data, *probes)).otherwise(F.array(data))))
    is_data = F.col("_p.w").isNull()
    made = made.select(
        *group,
        "_origin",
        "_event",
        F.col("_p.w").alias("_w"),
        (F.col("_origin") - F.col("_p.width")).alias("_x"),
        is_data.alias("_data"),
        *[F.when(is_data, F.col(c)).otherwise(F.lit(0).cast("long")).alias(c) for c in ("_n", "_k")],
    )
    # Probes sort before data at the same instant, so a running sum at a probe counts t' < x.
    within = Window.partitionBy(*group).orderBy("_x", "_data").rowsBetween(Window.unboundedPreceding, 0)
    counted = made.select(
        *group, "_origin", "_event", "_w", *[(F.sum(c).over(within) - F.col(c)).alias(f"_c{c}") for c in ("_n", "_k")]
    ).where("_event")

    aggs = []
    for total in ("_c_n", "_c_k"):
        aggs.append(F.max(F.when(F.col("_w").isNull(), F.col(total))).alias(f"{total}_now"))
        aggs += [F.max(F.when(F.col("_w") == name, F.col(total))).alias(f"{total}_{name}") for name in windows]
    pivoted = counted.groupBy(*group, "_origin").agg(*aggs)

    out = [*keys, F.timestamp_micros("_origin").alias(time_col)]
    for name in windows:
        out.append((F.col("_c_n_now") - F.col(f"_c_n_{name}")).alias(f"_views_{name}"))
        out.append((F.col("_c_k_now") - F.col(f"_c_k_{name}")).alias(f"_clicks_{name}"))
    return pivoted.select(*out)


def nested_trailing_counts(
    events: DataFrame,
    row: str,
    outer: str,
    inner: str,
    time_col: str,
    flag_col: str,
    windows: Mapping[str, int],
    asked: Column | None = None,
) -> DataFrame:
    """Per event, the trailing counts of its ``outer`` key and of its ``outer`` and ``inner`` keys together.

    Both are counted where the events of an ``outer`` key meet, so events are shuffled once and without
    their other columns.  ``row`` tells events apart and is all that the output keeps of them, beside
    ``_outer_views_<name>``, ``_outer_clicks_<name>``, ``_inner_views_<name>`` and ``_inner_clicks_<name>``.
    With ``asked``, all events are counted but only those it holds for are returned.  All events of an
    ``outer`` key are counted in one task: keys with very many are left to ``trailing_counts``.
    """
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = events.dropna(subset=[outer, inner, time_col]).select(
        row, outer, inner, micros(time_col).alias("_t"), F.coalesce(flag_col, F.lit(False)).alias("_flag"), (F.lit(True) if asked is None else asked).alias("_asked")
    )
    # The event itself, at width 0, and one probe per window.
    widths = [0, *windows.values()]
    probes = F.when(F.col("_asked"), F.array(*[F.lit(w).cast("long") for w in widths])).otherwise(F.array(F.lit(0).cast("long")))
    made = rows.repartition(parts, outer).withColumn("_width", F.explode(probes))
    event = F.col("_width") == 0
    made = made.select(
        row, outer, inner, "_asked", "_width", (F.col("_t") - F.col("_width")).alias("_x"),
        event.cast("long").alias("_n"), (event & F.col("_flag")).cast("long").alias("_k"),
    )
    totals = {}
    for level, keys in (("outer", [outer]), ("inner", [outer, inner])):
        earlier = Window.partitionBy(*keys).orderBy("_x").rangeBetween(Window.unboundedPreceding, -1)
        for what, count in (("views", "_n"), ("clicks", "_k")):
            totals[f"_{level}_{what}"] = F.coalesce(F.sum(count).over(earlier), F.lit(0))
    counted = made.select(row, outer, "_asked", "_width", *[total.alias(name) for name, total in totals.items()]).where("_asked")
    # What came before the event less what came before its window.
    upto = {name: F.sum(F.when(F.col("_width") == 0, F.col(name))) for name in totals}
    aggs = [
        (upto[name] - F.sum(F.when(F.col("_width") == width, F.col(name)))).alias(f"{name}_{window}")
        for name in totals for window, width in windows.items()
    ]
    return counted.groupBy(outer, row).agg(*aggs).drop(outer)


def counts_on_arrival(
    new: DataFrame,
    history: DataFrame | None,
    key: str,
    time_col: str,
    flag_col: str,
    arrival: list[str],
    windows: Mapping[str, int],
) -> DataFrame:
    """``new`` with its trailing counts as known when each row arrived.

    A row counts the events of its key that lie in its window and arrived before it: all of
    ``history``, and those rows of ``new`` that come earlier in the order of the ``arrival``
    columns, which must tell all rows apart.

    Rows are numbered in arrival order.  One number is smaller than another exactly if, at the
    highest binary digit in which they differ, it has a 0 and the other a 1.  So for each digit,
    rows that agree on all higher digits form a group, in which those with a 1 count those with a
    0.  A row thus takes part in as many groups as its key's numbers have digits, and a popular
    key is spread over the time of day as in ``trailing_counts``.
    """
    numbered = materialize(new.orderBy(key, *arrival).withColumn("_id", F.monotonically_increasing_id()))
    # The id holds the partition above bit 33 and the position below; move both together.
    position = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    digits = (numbered.agg(F.max(position)).first()[0] or 0).bit_length()
    numbered = numbered.withColumn("_number", F.shiftleft(F.shiftright("_id", 33), digits).bitwiseOR(position))
    spans = numbered.groupBy(key).agg(F.min("_number").bitwiseXOR(F.max("_number")).alias("_span"))
    # Digit -1 stands for the history, which all rows count.
    digit = F.when(F.col("_span") > 0, F.sequence(F.lit(-1), F.length(F.bin("_span")) - 1)).otherwise(F.array(F.lit(-1)))
    placed = (
        numbered.join(spans, on=key)
        .withColumn("_digit", F.explode(digit))
        .withColumn("_group", F.expr("if(_digit < 0, 0L, shiftright(_number, _digit + 1))"))
        .withColumn("_counted", F.expr("if(_digit < 0, 0L, 1 - (shiftright(_number, _digit) & 1))"))
    )
    groups = [key, "_digit", "_group"]
    events = placed.select(*groups, time_col, flag_col, "_counted")
    if history is not None:
        past = history.join(new.select(key).distinct(), on=key, how="left_semi")
        events = events.unionByName(
            past.select(key, F.lit(-1).alias("_digit"), F.lit(0).cast("long").alias("_group"), time_col, flag_col, F.lit(1).cast("long").alias("_counted"))
        )
    counts = trailing_counts(events, groups, time_col, flag_col, windows, weight_col="_counted")
    names = [f"_{what}_{name}" for name in windows for what in ("views", "clicks")]
    totals = (
        placed.where("_counted = 0")
        .join(counts, on=[*groups, time_col])
        .groupBy("_id")
        .agg(*[F.sum(name).alias(name) for name in names])
    )
    return numbered.join(totals, on="_id").select(*new.columns, *names)
