"""Pond and farm state derived from the conformed, visible pond log.

A pond's status comes from its latest dated visible record plus its whole
partial-harvest history.  Everything here is an aggregation keyed by pond or
farm: partial (map-side) aggregation collapses even a very hot key before the
shuffle, so no task ever holds all rows of one pond.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.operators.cleaning import drop_undated
from pondreport.functions import (
    FULL_STATUS,
    PARTIAL_STATUS,
    RUNNING_STATUS,
    classify_status,
    effective_harvest_type,
    mentions_partial,
)

POND_KEY = ["customer", "farm", "pond"]
FARM_KEY = ["customer", "farm"]


def _end_of_day(as_of: dt.date | str | Column) -> Column:
    """Midnight after ``as_of``: rows count when ``ts`` is before it."""
    day = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    return F.date_add(day.cast("date"), 1).cast("timestamp_ntz")


def with_harvest_flags(log: DataFrame) -> DataFrame:
    """Add ``effective_type`` and ``partial`` (either harvest column mentions partial)."""
    return log.withColumns({"effective_type": effective_harvest_type(), "partial": mentions_partial()})


def pond_state_partials(log: DataFrame) -> DataFrame:
    """Per pond key: the latest dated record as a (ts, row_no, effective_type)
    struct (null when the pond has no dated row yet) and the partial flag.

    Both parts merge with max and logical or, so states built from any split
    of the log combine into the same result, and merging a batch twice
    changes nothing.  That makes this the state of the streaming and upsert
    forms of the snapshot.
    """
    rows = with_harvest_flags(log)
    latest = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "row_no", "effective_type")))
    return rows.groupBy(*POND_KEY).agg(latest.alias("latest"), F.bool_or("partial").alias("has_partial"))


def merge_pond_states(*states: DataFrame) -> DataFrame:
    """Combine pond states (as from :func:`pond_state_partials`) key by key."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy(*POND_KEY).agg(F.max("latest").alias("latest"), F.bool_or("has_partial").alias("has_partial"))


def status_from_state(state: DataFrame) -> DataFrame:
    """Pond status rows from pond states; ponds without a dated record are left out."""
    return state.where(F.col("latest").isNotNull()).select(
        *POND_KEY,
        F.col("latest.row_no").alias("latest_row_no"),
        F.col("latest.ts").alias("latest_ts"),
        F.col("latest.effective_type").alias("effective_type"),
        F.col("has_partial"),
        classify_status("latest.effective_type", "has_partial").alias("status"),
    )


def pond_status(log: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Current status of every pond with at least one dated visible row.

    One aggregation per pond key fuses three steps: the latest dated row
    (greatest ``ts``, ties to the greatest ``row_no``), the effective harvest
    type of that row, and the partial history over all visible rows, dated
    or not.  With ``as_of``, dated rows after that day are ignored for both;
    undated rows always count toward partial history.
    """
    if as_of is not None:
        log = log.where(F.col("ts").isNull() | (F.col("ts") < _end_of_day(as_of)))
    return status_from_state(pond_state_partials(log))


def latest_pond_record(log: DataFrame, columns: list[str]) -> DataFrame:
    """The whole latest dated visible row of each pond, carrying ``columns``.

    The latest row is chosen inside the aggregation (max over a struct led by
    ``ts`` and ``row_no``), so there is no join back to the log.
    """
    carried = [c for c in columns if c not in ("ts", "row_no") + tuple(POND_KEY)]
    latest = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "row_no", *carried)))
    agg = log.groupBy(*POND_KEY).agg(latest.alias("_r")).where(F.col("_r").isNotNull())
    return agg.select(*POND_KEY, "_r.row_no", "_r.ts", *[F.col(f"_r.{c}").alias(c) for c in carried])


def farm_pond_summary(status: DataFrame) -> DataFrame:
    """Per farm: ponds with a status and how many are in each status.

    A farm runs while any of its ponds is not fully harvested.  Ponds are
    unique per farm in ``status``, so a plain count is the distinct count.
    """
    agg = status.groupBy(*FARM_KEY).agg(
        F.count(F.lit(1)).alias("n_ponds"),
        F.count_if(F.col("status") == FULL_STATUS).alias("n_full"),
        F.count_if(F.col("status") == PARTIAL_STATUS).alias("n_partial"),
        F.count_if(F.col("status") == RUNNING_STATUS).alias("n_running"),
    )
    return agg.withColumn("is_running", F.col("n_full") < F.col("n_ponds"))


CHUNK_KEY = POND_KEY + ["_day"]


def _with_day(rows: DataFrame) -> DataFrame:
    """Add the observation day, the chunk inside which row order is resolved by a window."""
    return rows.withColumn("_day", F.to_date("ts"))


def _with_history(status: str, has_partial: Column) -> Column:
    """A pond's status found from some of its rows, once it is known whether the others mention a partial harvest."""
    return F.when((F.col(status) == RUNNING_STATUS) & has_partial, F.lit(PARTIAL_STATUS)).otherwise(F.col(status))


def _period_ends(rows: DataFrame, period: str) -> DataFrame:
    """Status of each pond at the end of each ``period`` with dated rows, and at the end of the one before.

    ``rows`` have the status that the rows of their period alone give, and the column ``period``,
    null in undated rows.  ``steady`` tells whether that status is the same in all rows of the period.
    """
    ends = rows.groupBy(*POND_KEY, period).agg(
        F.max(F.struct("ts", "row_no", "status"))["status"].alias("status"),
        F.bool_or("partial").alias("partial"),
        (F.min("status") == F.max("status")).alias("steady"),
    )
    # Undated rows have no period and sort before every period.
    by_period = Window.partitionBy(*POND_KEY).orderBy(F.col(period).asc_nulls_first())
    before = F.bool_or("partial").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    ends = drop_undated(ends.withColumn("partial_before", F.coalesce(before, F.lit(False))), period)
    ends = ends.withColumn("status", _with_history("status", F.col("partial_before") | F.col("partial")))
    return ends.withColumn("prev_status", F.lag("status", 1, "").over(by_period))


def row_statuses(log: DataFrame, last_of: str | None = None, changes_only: bool = False) -> DataFrame:
    """Status of each pond after each of its dated visible rows, and after the row before (``prev_status``, '' if none).

    The status after a row uses that row as the latest record and the partial
    history of rows ordered at or before it, plus every undated row.  Rows are
    put in order within their day only; what came before is carried from day to
    day over one row per pond and day, so the rows of a busy pond spread over
    many tasks.

    With ``last_of`` ("month", for instance), only the last row of each pond in
    each such period counts; the period's first day is in a column of that name.
    The log is then reduced to one row per pond and period before it is shuffled.
    With ``changes_only``, only rows after which the status is another one.
    """
    # Rows without a whole key belong to no pond.
    rows = _with_day(with_harvest_flags(log)).where(" and ".join(f"{c} is not null" for c in POND_KEY))
    if last_of:
        rows = rows.withColumns({last_of: F.trunc("_day", last_of), "status": classify_status("effective_type", "partial")})
        statuses = _period_ends(rows, last_of).select(*POND_KEY, last_of, "prev_status", "status")
    else:
        # Of undated rows only partial harvests count.  Rows of a pond that lie together take less room in the shuffle.
        rows = rows.where(F.col("ts").isNotNull() | F.col("partial")).sortWithinPartitions(*POND_KEY)
        in_day = Window.partitionBy(*CHUNK_KEY).orderBy("ts", "row_no")
        rows = rows.withColumn("has_partial", F.bool_or("partial").over(in_day)).withColumn("status", classify_status("effective_type", "has_partial"))
        days = _period_ends(rows, "_day")
        if changes_only:
            # Rows of other days find no day below, and so no change.
            days = days.where(~F.col("steady") | (F.col("status") != F.col("prev_status")))
        days = days.select(*CHUNK_KEY, "partial_before", F.col("prev_status").alias("_prev_day_status"))
        rows = drop_undated(rows.withColumn("_prev_in_day", F.lag("status").over(in_day))).join(days, CHUNK_KEY, "left")
        statuses = rows.select(
            *CHUNK_KEY, "row_no", "ts", "effective_type",
            (F.col("partial_before") | F.col("has_partial")).alias("has_partial"),
            F.coalesce(_with_history("_prev_in_day", F.col("partial_before")), "_prev_day_status").alias("prev_status"),
            _with_history("status", F.col("partial_before")).alias("status"),
        )
    return statuses.where(F.col("status") != F.col("prev_status")) if changes_only else statuses


def pond_status_changes(log: DataFrame) -> DataFrame:
    """Rows of each pond where its status differs from the status after the previous row.

    The first dated row of each pond is always a change, with ``prev_status`` ''.
    """
    return row_statuses(log, changes_only=True).select(*POND_KEY, "row_no", "ts", "prev_status", "status")


def rows_with_cycle(log: DataFrame) -> DataFrame:
    """Dated visible rows with ``cycle_no``: one plus the full-harvest rows before the row.

    That running count is split in two levels: full rows of earlier days
    (a prefix sum over one row per pond-day) plus full rows earlier the same
    day (a window over one pond-day), so a busy pond is spread over tasks.
    """
    rows = _with_day(drop_undated(with_harvest_flags(log)))
    rows = rows.withColumn("_ends", F.col("effective_type").contains("full").cast("int"))
    in_day = Window.partitionBy(*CHUNK_KEY).orderBy("ts", "row_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before_in_day", F.coalesce(F.sum("_ends").over(in_day), F.lit(0)))
    per_day = rows.groupBy(*CHUNK_KEY).agg(F.sum("_ends").alias("_day_ends"))
    earlier = Window.partitionBy(*POND_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*CHUNK_KEY, F.coalesce(F.sum("_day_ends").over(earlier), F.lit(0)).alias("_before_day"))
    return rows.join(per_day, CHUNK_KEY).withColumn(
        "cycle_no", (F.col("_before_day") + F.col("_before_in_day") + 1).cast("int")
    )


def pond_cycles(log: DataFrame) -> DataFrame:
    """Culture cycles of each pond: a row whose effective type says full ends its cycle."""
    rows = rows_with_cycle(log)
    return rows.groupBy(*POND_KEY, "cycle_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.max(F.struct("ts", "row_no", "_ends"))["_ends"] == 1).alias("ended_full"),
        F.bool_or("partial").alias("has_partial"),
    )


def monthly_status_steps(log: DataFrame) -> DataFrame:
    """Each pond's months in which its month-end status differs from the one before (``prev_status``)."""
    steps = row_statuses(log, last_of="month", changes_only=True)
    return steps.withColumn("prev_status", F.nullif("prev_status", F.lit("")))


def _status_delta(status: str) -> Column:
    """+1 where a pond enters ``status``, -1 where it leaves it."""
    gained = (F.col("status") == status).cast("int")
    lost = F.coalesce((F.col("prev_status") == status).cast("int"), F.lit(0))
    return gained - lost


def farm_month_states(steps: DataFrame) -> DataFrame:
    """Whether each farm runs at the end of each month in which one of its ponds changed status,
    and by how much its ponds, and those of each status, grew in number (``d_`` columns)."""
    farm_delta = steps.groupBy(*FARM_KEY, "month").agg(
        F.sum(F.col("prev_status").isNull().cast("int")).alias("d_ponds"),
        F.sum(_status_delta(FULL_STATUS)).alias("d_full"),
        F.sum(_status_delta(PARTIAL_STATUS)).alias("d_partial"),
        F.sum(_status_delta(RUNNING_STATUS)).alias("d_running_ponds"),
    )
    cum = Window.partitionBy(*FARM_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return farm_delta.withColumn("running", F.sum("d_full").over(cum) < F.sum("d_ponds").over(cum))


def running_farm_months(log: DataFrame) -> DataFrame:
    """One row per farm and month at whose end the farm runs, up to the last month of the log."""
    last = log.select(F.trunc(F.max("ts"), "month").cast("date")).scalar()
    until = F.add_months(F.lead("month").over(Window.partitionBy(*FARM_KEY).orderBy("month")), -1)
    spells = farm_month_states(monthly_status_steps(log)).withColumn("until", F.coalesce(until, last)).where("running")
    return spells.select(*FARM_KEY, F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def monthly_status_counts(log: DataFrame) -> DataFrame:
    """Month-end pond counts by status and running-farm counts over the whole history.

    Each pond's status at a month end is the status after its last dated row
    up to then.  Rather than re-deriving every month, the job reduces rows to
    one status per (pond, month with rows), turns consecutive months into
    +1/-1 deltas per status and per running farm, and adds the deltas up along
    the (small) month axis.  Work stays proportional to the log, not to
    ponds times months.
    """
    farm_state = farm_month_states(monthly_status_steps(log))
    by_farm = Window.partitionBy(*FARM_KEY).orderBy("month")
    farm_state = farm_state.withColumn("prev_running", F.coalesce(F.lag("running").over(by_farm), F.lit(False)))
    deltas = farm_state.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("d_ponds", "d_full", "d_partial", "d_running_ponds")],
        F.sum(F.col("running").cast("int") - F.col("prev_running").cast("int")).alias("d_running_farms"),
    )
    span = log.where(F.col("ts").isNotNull()).agg(
        F.trunc(F.min("ts"), "month").cast("date").alias("lo"), F.trunc(F.max("ts"), "month").cast("date").alias("hi")
    )
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    grid = months.join(deltas, "month", "left").na.fill(0)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        "month",
        *[F.sum(f"d_{c}").over(upto).cast("long").alias(f"n_{c}") for c in ("ponds", "full", "partial", "running_ponds", "running_farms")],
    )
