"""Ordered scans that stay distributed when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; with a hot entity (an automated ticket, one huge workbook) that task
does most of the work.  :func:`ordered_scan` splits each key into *buckets* -
ranges of the order column given by a caller-chosen, order-preserving bucket
expression - and runs the window inside each ``(key, bucket)``.  A plain
aggregation reduces each bucket to one summary row (its last non-NULL values,
sums, first and last order values).  What flows into a bucket from its
neighbours is the same question asked of the summary rows, so they are scanned
in the same way, in buckets of their own, for as many levels as the caller
wants, and joined back.

The result equals the plain window for any bucketing, because every output
is an associative fold over the rows before (or after) the current one.

Rows are exchanged once: windows and join both use the *slot*, a hash of key
and bucket that is never NULL.  Equal hashes of different keys do no harm, as
keys and bucket are compared too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_P = "__os_"
_AT, _GROUP, _SLOT, _JUMP = f"{_P}at", f"{_P}group", f"{_P}slot", f"{_P}jump"
FAN_OUT_BITS = 10  # a bucket of summaries covers 1,024 neighbouring buckets


def slot(keys: Sequence[str], bucket: str) -> Column:
    """What :func:`ordered_scan` partitions rows by."""
    return F.xxhash64(*keys, bucket)


def _sum_or_null(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far)


def _within(kind: str, value: Column, w) -> Column:
    """What a row receives from the other rows of its bucket."""
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    if kind == "last":
        return F.last(value, ignorenulls=True).over(earlier)
    if kind == "sum":
        return F.sum(value).over(earlier)
    if kind == "prev":
        return F.lag(value).over(w)
    if kind == "next":
        return F.lead(value).over(w)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.first(value, ignorenulls=kind == "first_set").over(whole)


def _summary(kind: str, value: Column, at: str) -> Column:
    """A bucket's value, as its neighbours need it.  A NULL ``at`` comes first, hence the struct."""
    if kind == "last":
        return F.max_by(value, F.when(value.isNotNull(), F.struct(at)))
    if kind == "first":
        return F.min_by(value, F.struct(at))
    if kind == "first_set":
        return F.min_by(value, F.when(value.isNotNull(), F.struct(at)))
    return {"sum": F.sum, "prev": F.max, "next": F.min}[kind](value)


def _combined(kind: str, near: Column, far: Column) -> Column:
    """Joins what comes from the same bucket with what comes from other buckets."""
    if kind == "sum":
        return _sum_or_null(near, far)
    return far if kind.startswith("first") else F.coalesce(near, far)


def _received(df: DataFrame, keys: list[str], at: str, bucket: str | None, levels: int,
              values: dict[str, tuple[str, Column]], session_gap: int | None, placed: bool = False) -> DataFrame:
    """Adds to each row what it receives from the other rows of its key, as ``__os_in_<name>``.

    ``values`` names each fold with its kind and the row's own contribution.
    Without a bucket, the rows of a key are scanned in one piece.  ``placed``: the rows are partitioned by slot.
    """
    source = df
    if bucket and not placed:
        df = df.repartition(_SLOT)
    part = [_SLOT, *keys, bucket] if bucket else keys
    w = Window.partitionBy(*part).orderBy(at)
    if session_gap is not None:
        # Whether a session starts between the row before and this one; at a bucket's edge the summaries tell.
        apart = values["next"][1] - F.lag(values["prev"][1]).over(w) > F.lit(session_gap)
        df = source = df.withColumn(_JUMP, F.when(apart, F.lit(1)).otherwise(F.lit(0)))
    near = {f"{_P}in_{name}": _within(kind, value, w) for name, (kind, value) in values.items()}
    if session_gap is not None:
        up_to = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        near[f"{_P}in_starts"] = F.coalesce(near[f"{_P}in_starts"], F.lit(0)) + F.sum(_JUMP).over(up_to)
    local = df.withColumns(near)
    if not bucket:
        return local

    totals = {name: _summary(kind, value, at) for name, (kind, value) in values.items()}
    if session_gap is not None:
        totals["starts"] = F.sum(values["starts"][1] + F.col(_JUMP))
    summaries = source.groupBy(*part).agg(*[total.alias(f"{_P}of_{name}") for name, total in totals.items()])
    names = [f"{_P}k{i}" for i in range(len(keys))]
    summaries = summaries.select(
        *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(bucket).alias(_AT), _SLOT,
        *[f"{_P}of_{name}" for name in values]).withColumn(f"{_P}to{levels}", F.col(_SLOT))
    upper = None
    if levels > 1:
        upper = _GROUP
        summaries = summaries.withColumn(_GROUP, F.shiftright(F.col(_AT).cast("long"), FAN_OUT_BITS))
        summaries = summaries.withColumn(_SLOT, slot(names, _GROUP))
    summaries = _received(summaries, names, _AT, upper, levels - 1,
                          {name: (kind, F.col(f"{_P}of_{name}")) for name, (kind, _) in values.items()}, session_gap)
    # Column names tell the levels apart.
    theirs = [f"{_P}same{levels}_{i}" for i in range(len(keys) + 1)]
    far = summaries.select(
        f"{_P}to{levels}", *[F.col(n).alias(other) for n, other in zip([*names, _AT], theirs)],
        *[F.col(f"{_P}in_{name}").alias(f"{_P}far{levels}_{name}") for name in values])

    # Only the slot is a join key.  A NULL key is a group of its own, as in the windows.
    same = F.col(_SLOT) == F.col(f"{_P}to{levels}")
    for ours, other in zip([*keys, bucket], theirs):
        same &= F.coalesce(F.col(ours) == F.col(other), F.col(ours).isNull() & F.col(other).isNull())
    return local.join(far, same).withColumns({
        f"{_P}in_{name}": _combined(kind, F.col(f"{_P}in_{name}"), F.col(f"{_P}far{levels}_{name}"))
        for name, (kind, _) in values.items()}).drop(*far.columns)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    carry: Sequence[str] = (),
    carry_before: Sequence[str] = (),
    running_sum: Sequence[str] = (),
    running_count: Sequence[str] = (),
    prev_order: str | None = None,
    next_order: str | None = None,
    first_of: Sequence[str] = (),
    first_set_of: Sequence[str] = (),
    session_gap: int | None = None,
    session_col: str = "session_no",
    suffix: str = "_filled",
    levels: int = 1,
    slot_col: str | None = None,
) -> DataFrame:
    """Distributed running computations over rows ordered by ``order`` within ``keys``.

    ``order`` must be unique within ``keys``; ``bucket`` names an existing
    column that never decreases as ``order`` increases within a key.

    With one level, a single task sees all bucket summaries of a key.  Each
    further level, for whole-number buckets, divides what it sees by 1,024.

    ``slot_col`` names a column holding :func:`slot` of keys and bucket, if the
    rows are partitioned by it already; they are then not exchanged again.

    Outputs (added columns):

    * ``carry``:        ``<c><suffix>`` - last non-NULL value at or before the row.
    * ``carry_before``: ``<c>_before`` - last non-NULL value strictly before the row.
    * ``running_sum``:  ``<c>_cum`` - sum of non-NULL values up to the row,
      NULL until the first non-NULL value.
    * ``running_count``: ``<c>_count`` - number of non-NULL values up to the row.
    * ``prev_order`` / ``next_order``: output column names holding the order value
      of the previous / next row of the key (NULL at the ends).
    * ``first_of``:     ``<c>_first`` - the value of ``c`` on the key's first row.
    * ``first_set_of``: ``<c>_first_set`` - the key's first non-NULL value of ``c``.
    * ``session_gap``:  ``session_col`` - 1-based session number within the key,
      a new session starting where the order value jumps by more than the gap
      since the previous row.
    """
    keys = list(keys)
    counted = {c: F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in running_count}
    values: dict[str, tuple[str, Column]] = {}
    values |= {f"last_{c}": ("last", F.col(c)) for c in [*carry, *carry_before]}
    values |= {f"sum_{c}": ("sum", F.col(c)) for c in running_sum}
    values |= {f"count_{c}": ("sum", n) for c, n in counted.items()}
    values |= {f"first_{c}": ("first", F.col(c)) for c in first_of}
    values |= {f"set_{c}": ("first_set", F.col(c)) for c in first_set_of}
    if prev_order or session_gap is not None:
        values["prev"] = ("prev", F.col(order))
    if next_order or session_gap is not None:
        values["next"] = ("next", F.col(order))
    if session_gap is not None:
        values["starts"] = ("sum", F.lit(0))

    df = df.withColumn(_SLOT, F.col(slot_col) if slot_col else slot(keys, bucket))
    out = _received(df, keys, order, bucket, levels, values, session_gap, placed=slot_col is not None)

    def received(name: str) -> Column:
        return F.col(f"{_P}in_{name}")

    final = {f"{c}{suffix}": F.coalesce(F.col(c), received(f"last_{c}")) for c in carry}
    final |= {f"{c}_before": received(f"last_{c}") for c in carry_before}
    final |= {f"{c}_cum": _sum_or_null(received(f"sum_{c}"), F.col(c)) for c in running_sum}
    final |= {f"{c}_count": F.coalesce(received(f"count_{c}"), F.lit(0)) + n for c, n in counted.items()}
    final |= {f"{c}_first": received(f"first_{c}") for c in first_of}
    final |= {f"{c}_first_set": received(f"set_{c}") for c in first_set_of}
    if prev_order:
        final[prev_order] = received("prev")
    if next_order:
        final[next_order] = received("next")
    if session_gap is not None:
        final[session_col] = (received("starts") + F.lit(1)).cast("long")
    return out.withColumns(final).drop(*[c for c in out.columns if c.startswith(_P)])


def with_bucket(df: DataFrame, order: str, width: int, name: str = "__bucket") -> DataFrame:
    """Add an integer bucket column: ``floor(order / width)``."""
    return df.withColumn(name, F.floor(F.col(order) / F.lit(width)).cast("long"))


def scan_levels(keys: Sequence[str]) -> int:
    """Levels of summaries: without keys the whole table is one sequence, and three keep any task's
    share of the summaries under 1,024 up to 2**40 order units."""
    return 1 if keys else 3


def running_totals(df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str] = (),
                   bucket_width: int = 1024, keep_gaps: bool = False) -> DataFrame:
    """Running sums of ``cols`` in ``order`` within ``keys`` as ``<c>_cum``.

    NULL until the first non-NULL value; a NULL row repeats the previous total,
    or stays NULL when ``keep_gaps`` is set.  ``order`` must be a unique,
    numeric column within ``keys``; rows are bucketed by ``order / bucket_width``
    so a huge key (or no key at all) is still spread over many tasks.
    """
    b = "__rt_bucket"
    scanned = ordered_scan(with_bucket(df, order, bucket_width, b), keys, order, b, running_sum=cols,
                           levels=scan_levels(keys))
    if keep_gaps:
        scanned = scanned.withColumns(
            {f"{c}_cum": F.when(F.col(c).isNotNull(), F.col(f"{c}_cum")) for c in cols})
    return scanned.drop(b)


def fill_down(df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str] = (),
              bucket_width: int = 1024) -> DataFrame:
    """Replace NULLs with the last earlier non-NULL value within ``keys`` in ``order``.

    Leading NULLs stay NULL; filling twice equals filling once.
    """
    b = "__fd_bucket"
    scanned = ordered_scan(with_bucket(df, order, bucket_width, b), keys, order, b,
                           carry=cols, suffix="__filled", levels=scan_levels(keys))
    return scanned.withColumns({c: F.col(f"{c}__filled") for c in cols}).drop(
        b, *[f"{c}__filled" for c in cols])


def assign_surrogate_keys(df: DataFrame, name: str = "id", start: int | Column = 1) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` without gaps and without a single-task window.

    The input is checkpointed once to the shared checkpoint folder so that
    partition ids and per-partition positions are stable; a per-partition row
    count (one row per partition, so the broadcast is bounded by the partition
    count) summed in partition order gives each partition's offset.  ``start``
    may be a Column, e.g. one more than the largest id already stored.
    """
    from rowsmith.session import cut_lineage

    stable = cut_lineage(df)
    tagged = stable.withColumns({
        "__sk_part": F.spark_partition_id(),
        "__sk_mid": F.monotonically_increasing_id(),
    })
    tagged = tagged.withColumn(
        "__sk_pos", F.col("__sk_mid") - F.shiftleft(F.col("__sk_part").cast("long"), 33))
    counts = tagged.groupBy("__sk_part").agg(F.count(F.lit(1)).alias("__sk_n"))
    offsets = counts.withColumn(
        "__sk_off",
        F.coalesce(F.sum("__sk_n").over(Window.orderBy("__sk_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("__sk_part", "__sk_off")), "__sk_part")
    first = start if isinstance(start, Column) else F.lit(start)
    return out.withColumn(name, (F.col("__sk_off") + F.col("__sk_pos") + first).cast("long")) \
        .drop("__sk_part", "__sk_mid", "__sk_pos", "__sk_off")
