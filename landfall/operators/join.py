"""The latest-value join of customers and orders, in batch form.

Per key there is a customer slot and an order slot, both empty at the start.
Records arrive in the order (landed_at, customers before orders, file_path,
line_no). Each record replaces its own slot, stamped with its landing time; then,
if the other slot is set and younger than the time to live, one row is emitted
with the order from the order slot and the customer from the customer slot. A
match clears nothing, reading never refreshes a stamp, and replaced or unmatched
records vanish. With customers first and unique ids it equals an inner join; in
general it loses orders that wait for a customer behind a later order, and it
re-emits the latest order when a customer changes.

Spark plan: one window over a key's records in arrival order carries its last customer and last
order forward, so the records are shuffled once. A hot key has more records than one task should
hold. Its rows of one (landing time, side, file, block of lines) are consecutive in arrival order and
all of one side, so every row of such a segment sees the same partner: the last record of the other
side in earlier segments. A partial aggregation reduces each segment to its last record, the window
runs over these summaries, and the rows are joined to their segment's partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.operators.scan import LINE_BLOCK
from landfall.operators.sizing import broadcast_if_small, in_parts
from landfall.operators.staging import as_table, materialized
from landfall.records import AMOUNT_TYPE, TTL_SECONDS

CUSTOMER_SIDE = 0
ORDER_SIDE = 1
# A file's lines come in blocks, so one key that fills a large file is still spread over tasks.
SEGMENT = ["file_path", "block"]
# Records of one key that a single task may hold. Keys with more are joined by segments.
HOT_KEY_RECORDS = 100_000
# Segments of hot keys that are broadcast to their rows.
BROADCAST_SEGMENTS = 300_000


def arrivals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Both feeds' good records tagged by side, with the join's segment columns.

    Columns: key, stamp, side, file_path, line_no, c (customer payload struct,
    null for orders), o (order payload struct, null for customers), block (of lines).
    """
    cust = customers.select(
        F.col("id").alias("key"),
        F.col("landed_at").alias("stamp"),
        F.lit(CUSTOMER_SIDE).alias("side"),
        "file_path",
        "line_no",
        F.struct(F.col("name"), F.col("city")).alias("c"),
        F.lit(None)
        .cast("struct<order_id:int,amount:decimal(18,2),file_path:string,line_no:bigint>")
        .alias("o"),
    )
    ords = orders.select(
        F.col("customer_id").alias("key"),
        F.col("landed_at").alias("stamp"),
        F.lit(ORDER_SIDE).alias("side"),
        "file_path",
        "line_no",
        F.lit(None).cast("struct<name:string,city:string>").alias("c"),
        F.struct(
            F.col("order_id"),
            F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
            F.col("file_path"),
            F.col("line_no"),
        ).alias("o"),
    )
    return cust.unionByName(ords).withColumn("block", F.floor(F.col("line_no") / F.lit(LINE_BLOCK)))


def segment_partners(
    arr: DataFrame, segment_cols: list[str], pos_col: str
) -> DataFrame:
    """One row per segment (key, stamp, side, *segment_cols) with its partner.

    Columns: the segment columns, ``n`` (rows in the segment), ``last_c`` and
    ``last_o`` (the segment's last record), ``prev_c`` and ``prev_o`` (the last
    customer and order of earlier segments of the key, as ``rec`` with its
    ``stamp``), and ``partner_stamp``: the stamp of ``prev_o`` for customer
    segments and of ``prev_c`` for order segments, null when that slot is empty.
    Rows that have ``n`` already stand for so many rows of their segment.
    """
    seg = ["key", "stamp", "side", *segment_cols]
    summary = arr.groupBy(*seg).agg(
        (F.max("n") if "n" in arr.columns else F.count(F.lit(1))).alias("n"),
        F.max_by(F.struct("c", "o"), F.col(pos_col)).alias("_last"),
    )
    w = (
        Window.partitionBy("key")
        .orderBy("stamp", "side", *segment_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    side = F.col("side")
    prev_c = F.last(
        F.when(side == CUSTOMER_SIDE, F.struct(F.col("_last.c").alias("rec"), F.col("stamp"))),
        ignorenulls=True,
    ).over(w)
    prev_o = F.last(
        F.when(side == ORDER_SIDE, F.struct(F.col("_last.o").alias("rec"), F.col("stamp"))),
        ignorenulls=True,
    ).over(w)
    return (
        summary.select(
            *seg,
            "n",
            F.col("_last.c").alias("last_c"),
            F.col("_last.o").alias("last_o"),
            prev_c.alias("prev_c"),
            prev_o.alias("prev_o"),
        )
        .withColumn(
            "partner_stamp",
            F.when(side == CUSTOMER_SIDE, F.col("prev_o.stamp")).otherwise(F.col("prev_c.stamp")),
        )
    )


def is_live(partner_stamp: Column, stamp: Column, ttl_seconds: int | None) -> Column:
    """The partner slot is set and younger than the time to live at ``stamp``.

    A slot exactly ``ttl_seconds`` old has expired. Interval arithmetic on
    timestamps is exact in microseconds and independent of the session time zone.
    """
    if ttl_seconds is None:
        return partner_stamp.isNotNull()
    limit = stamp - F.make_dt_interval(secs=F.lit(ttl_seconds))
    return partner_stamp.isNotNull() & (partner_stamp > limit)


def split_hot_keys(arr: DataFrame, limit: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``arr`` without its hot keys, in parts that a task can sort, and the rows of these keys (None when there are none).

    A key is hot with more than ``limit`` rows, so hot keys are few however large ``arr`` is.
    """
    counts = arr.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    is_hot = F.col("n") > (HOT_KEY_RECORDS if limit is None else limit)
    found = counts.agg(F.sum(F.when(~is_hot, F.col("n"))).alias("others"), F.collect_list(F.when(is_hot, F.col("key"))).alias("hot")).first()
    if not found["hot"]:
        return in_parts(arr, found["others"] or 0, "key"), None
    of_hot_key = F.coalesce(F.col("key").isin(found["hot"]), F.lit(False))
    return in_parts(arr.filter(~of_hot_key), found["others"] or 0, "key"), arr.filter(of_hot_key)


def _partner_stamp() -> Column:
    return F.when(F.col("side") == CUSTOMER_SIDE, F.col("prev_o.stamp")).otherwise(F.col("prev_c.stamp"))


def _scan_keys(arr: DataFrame) -> DataFrame:
    """``arr`` with ``prev_c``, ``prev_o`` and ``partner_stamp``; a task holds all rows of a key."""
    earlier = Window.partitionBy("key").orderBy("stamp", "side", "file_path", "line_no").rowsBetween(Window.unboundedPreceding, -1)

    def last(side: int, record: str) -> Column:
        return F.last(F.when(F.col("side") == side, F.struct(F.col(record).alias("rec"), F.col("stamp"))), ignorenulls=True).over(earlier)

    return arr.select("*", last(CUSTOMER_SIDE, "c").alias("prev_c"), last(ORDER_SIDE, "o").alias("prev_o")).withColumn("partner_stamp", _partner_stamp())


def join_by_key(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join of stored ``rows`` with a ``table`` that has one row per ``key``.

    Rows of hot keys stay where they are, and the few rows of ``table`` for these keys are broadcast. So no task
    reads all rows of such a key.
    """
    others, hot = split_hot_keys(rows)
    joined = others.join(table, "key")
    if hot is None:
        return joined
    of_hot_keys = as_table(table.join(hot.select("key").distinct(), "key", "left_semi"))
    return joined.unionByName(hot.join(F.broadcast(of_hot_keys), "key"))


def _last_of_segments(arr: DataFrame) -> DataFrame:
    """The last row of every segment, with ``n``, the number of its rows.

    Whole records can't be aggregated in a hash table: each task would sort all of its rows. So only positions
    are aggregated, and the records at these positions are looked up.
    """
    seg = ["key", "stamp", "side", *SEGMENT]
    ends = as_table(arr.groupBy(*seg).agg(F.max("line_no").alias("line_no"), F.count(F.lit(1)).alias("n")))
    return arr.join(broadcast_if_small(ends, BROADCAST_SEGMENTS), [*seg, "line_no"])


def with_partners(arr: DataFrame) -> DataFrame:
    """Every row of ``arr`` with the last customer and order before it (see ``segment_partners``)."""
    others, hot = split_hot_keys(arr)
    scanned = _scan_keys(others)
    if hot is None:
        return scanned
    seg = ["key", "stamp", "side", *SEGMENT]
    # The few segments of hot keys are broadcast, so that their rows stay where they are.
    partners = as_table(segment_partners(_last_of_segments(hot), SEGMENT, "line_no").select(*seg, "prev_c", "prev_o", "partner_stamp"))
    return scanned.unionByName(hot.join(broadcast_if_small(partners, BROADCAST_SEGMENTS), seg))


def _emitted(arr: DataFrame, ttl_seconds: int | None) -> DataFrame:
    """Arrival rows that emit, with their partner."""
    return with_partners(arr).filter(is_live(F.col("partner_stamp"), F.col("stamp"), ttl_seconds))


def _emitted_columns(df: DataFrame) -> list[Column]:
    is_cust = F.col("side") == CUSTOMER_SIDE
    return [
        F.when(is_cust, F.col("prev_o.rec.order_id")).otherwise(F.col("o.order_id")).alias("order_id"),
        F.col("key").alias("customer_id"),
        F.when(is_cust, F.col("c.name")).otherwise(F.col("prev_c.rec.name")).alias("customer_name"),
        F.when(is_cust, F.col("c.city")).otherwise(F.col("prev_c.rec.city")).alias("city"),
        F.when(is_cust, F.col("prev_o.rec.amount")).otherwise(F.col("o.amount")).alias("amount"),
        F.col("stamp").alias("emitted_at"),
    ]


def _stored_arrivals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Arrivals stored once, with the order columns that joined rows need."""
    order = F.when(F.col("o").isNotNull(), F.struct("o.order_id", "o.amount"))
    return materialized(arrivals(customers, orders).withColumn("o", order))


def _of_side(arr: DataFrame, side: int) -> DataFrame:
    """Rows of one side that emit without expiry. Earlier records of that side are not needed, and so not in the plan."""
    partner = "prev_c" if side == ORDER_SIDE else "prev_o"
    emits = (F.col("side") == side) & F.col(f"{partner}.stamp").isNotNull()
    return with_partners(arr).filter(emits).withColumn("side", F.lit(side))


def latest_value_join(
    customers: DataFrame, orders: DataFrame, ttl_seconds: int | None = TTL_SECONDS
) -> DataFrame:
    """Rows emitted by the latest-value join, with ``emitted_at`` and ``trigger``.

    ``ttl_seconds=None`` turns expiry off.
    """
    out = _emitted(_stored_arrivals(customers, orders), ttl_seconds)
    return out.select(
        *_emitted_columns(out),
        F.when(F.col("side") == CUSTOMER_SIDE, F.lit("customer"))
        .otherwise(F.lit("order"))
        .alias("trigger"),
    )


def join_with_ttl_ordered(
    customers: DataFrame, orders: DataFrame, ttl_seconds: int | None = TTL_SECONDS
) -> DataFrame:
    """Emitted rows with the arrival order of the triggering record kept as
    columns (side, file_path, line_no), for reports that sequence emissions."""
    out = _emitted(_stored_arrivals(customers, orders), ttl_seconds)
    return out.select(
        *_emitted_columns(out),
        F.when(F.col("side") == CUSTOMER_SIDE, F.lit("customer"))
        .otherwise(F.lit("order"))
        .alias("trigger"),
        F.col("side").alias("_side"),
        F.col("file_path").alias("_file_path"),
        F.col("line_no").alias("_line_no"),
    )


def join_on_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with the latest earlier customer version of its key, no expiry."""
    out = _of_side(_stored_arrivals(customers, orders), ORDER_SIDE)
    return out.select(*_emitted_columns(out))


def join_on_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer version with the latest earlier order of its key, no expiry."""
    out = _of_side(_stored_arrivals(customers, orders), CUSTOMER_SIDE)
    return out.select(*_emitted_columns(out))


_COUNTED = ["file_path", "line_no", "order_id", "customer_id", "amount", "landed_at", "_on_arrival", "_later", "_first_later"]


def _count_by_key(arr: DataFrame, ttl_seconds: int | None) -> DataFrame:
    """Emissions of every order line; a task holds all rows of a key."""
    is_order = F.col("side") == ORDER_SIDE
    # Within its key, a line is known by its rank, which takes less to sort than its path.
    rank = F.rank().over(Window.partitionBy("key").orderBy("stamp", "side", "file_path", "line_no"))
    ranked = arr.withColumn("_rank", rank).withColumn("o", F.when(is_order, F.struct("o.order_id", "o.amount", "_rank")))
    held = F.when(is_order, F.col("_rank")).otherwise(F.col("prev_o.rec._rank"))
    scanned = _scan_keys(ranked).select(
        "key", "stamp", "side", "file_path", "line_no", "o.order_id", "o.amount",
        is_live(F.col("partner_stamp"), F.col("stamp"), ttl_seconds).alias("_on_arrival"), held.alias("_held"))
    # Every customer that meets a live order counts for the line of that order.
    line = Window.partitionBy("key", "_held")
    met = ~is_order & F.col("_on_arrival")
    return scanned.select(
        "*", F.count_if(met).over(line).alias("_later"), F.min(F.when(met, F.col("stamp"))).over(line).alias("_first_later")
    ).filter(is_order).withColumnsRenamed({"key": "customer_id", "stamp": "landed_at"}).select(*_COUNTED)


def _count_by_segment(arr: DataFrame, ttl_seconds: int | None) -> DataFrame:
    """Emissions of every order line of hot keys, counted per customer segment."""
    line = F.when(F.col("o").isNotNull(), F.struct("file_path", "line_no"))
    partners = as_table(segment_partners(_last_of_segments(arr).withColumn("o", line), SEGMENT, "line_no").select("key", "stamp", "side", *SEGMENT, "n", "prev_o", "partner_stamp"))
    stamp = F.col("stamp")
    by_customers = (
        partners.filter(
            (F.col("side") == CUSTOMER_SIDE) & is_live(F.col("partner_stamp"), stamp, ttl_seconds)
        )
        .groupBy(
            F.col("prev_o.rec.file_path").alias("file_path"),
            F.col("prev_o.rec.line_no").alias("line_no"),
        )
        .agg(F.sum("n").alias("_later"), F.min("stamp").alias("_first_later"))
    )
    order_segments = partners.filter(F.col("side") == ORDER_SIDE).select(
        "key", "stamp", *SEGMENT, is_live(F.col("partner_stamp"), stamp, ttl_seconds).alias("_on_arrival")
    )
    lines = arr.filter(F.col("side") == ORDER_SIDE).select(
        "key", "stamp", *SEGMENT, "line_no", "o.order_id", "o.amount"
    )
    return (
        lines.join(order_segments, ["key", "stamp", *SEGMENT])
        .join(as_table(by_customers), ["file_path", "line_no"], "left")
        .withColumnsRenamed({"key": "customer_id", "stamp": "landed_at"})
        .select(*_COUNTED)
    )


def order_emission_counts(
    customers: DataFrame, orders: DataFrame, ttl_seconds: int | None = TTL_SECONDS
) -> DataFrame:
    """Per good order line: how often the expiring join emitted it, and when first.

    An order line is emitted on arrival when a live customer is in the slot, and
    again for every customer arrival while it holds the order slot and is live.
    Customer-triggered emissions are attributed to that order's line.
    """
    arr = _stored_arrivals(customers.withColumns({"name": F.lit(None).cast("string"), "city": F.lit(None).cast("string")}), orders)
    others, hot = split_hot_keys(arr)
    counted = _count_by_key(others, ttl_seconds)
    if hot is not None:
        counted = counted.unionByName(_count_by_segment(hot, ttl_seconds))
    on_arrival = F.col("_on_arrival").cast("long")
    later = F.coalesce(F.col("_later"), F.lit(0)).cast("long")
    first = F.when(F.col("_on_arrival"), F.col("landed_at")).otherwise(F.col("_first_later"))
    return counted.select(
        "file_path",
        "line_no",
        "order_id",
        "customer_id",
        (on_arrival + later).alias("emissions"),
        first.alias("first_emitted_at"),
        F.floor(
            (F.unix_micros(first) - F.unix_micros(F.col("landed_at"))) / F.lit(1_000_000)
        ).cast("long").alias("wait_seconds"),
        "amount",
        "landed_at",
    )


def expiry_tradeoff(customers: DataFrame, orders: DataFrame, hours: list[int]) -> DataFrame:
    """What the join would emit, lose and remember if slots expired after each of ``hours``.

    Works on segments, not rows. An order segment that meets a live customer emits all its
    lines; otherwise only its last line can still be emitted, by a customer that comes next
    and in time. A slot is held from its stamp until it is replaced or expires.
    """
    arr = materialized(arrivals(customers, orders))
    order = Window.partitionBy("key").orderBy("stamp", "side", *SEGMENT)
    following = F.lead(F.struct("side", "stamp")).over(order)
    age = F.unix_micros("stamp") - F.unix_micros("partner_stamp")
    wait = F.when(F.col("next.side") == CUSTOMER_SIDE, F.unix_micros("next.stamp") - F.unix_micros("stamp"))
    lifetimes = F.explode(F.array(*map(F.lit, hours))).alias("expiry_hours")
    limit = F.col("expiry_hours") * F.lit(3_600_000_000)
    on_arrival = F.coalesce(F.col("age") < limit, F.lit(False))
    later = F.coalesce(F.col("wait") < limit, F.lit(False)).cast("long")
    is_order = F.col("side") == ORDER_SIDE
    counts = (
        segment_partners(arr, SEGMENT, "line_no")
        .withColumn("next", following)
        .select("side", "n", age.alias("age"), wait.alias("wait"), lifetimes)
        .groupBy("expiry_hours")
        .agg(
            F.sum(F.when(on_arrival, F.col("n")).otherwise(0)).alias("emitted_rows"),
            F.sum(F.when(is_order, F.when(on_arrival, F.col("n")).otherwise(later)).otherwise(0)).alias("orders_emitted"),
            F.sum(F.when(is_order, F.col("n")).otherwise(0)).alias("_orders"),
        )
    )
    replaced = F.lead("at").over(Window.partitionBy("key", "side").orderBy("at"))
    held = (
        arr.select("key", "side", F.unix_micros("stamp").alias("at")).distinct()
        .select("at", replaced.alias("replaced"))
        # Apart from the window, which would otherwise see each slot once per lifetime.
        .select("at", "replaced", lifetimes)
        .select("expiry_hours", F.inline(F.array(
            F.struct(F.col("at"), F.lit(1).alias("change")),
            F.struct(F.least("replaced", F.col("at") + limit).alias("at"), F.lit(-1).alias("change")),
        )))
    )
    # Slots are summed up day by day, on top of what the days before have left.
    moments = held.groupBy("expiry_hours", F.expr("at div 86400000000").alias("day"), "at").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("expiry_hours").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = F.sum("change").over(Window.partitionBy("expiry_hours", "day").orderBy("at"))
    by_day = moments.withColumn("slots", running).groupBy("expiry_hours", "day").agg(F.sum("change").alias("change"), F.max("slots").alias("slots"))
    left = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = by_day.select("expiry_hours", (F.col("slots") + left).alias("slots")).groupBy("expiry_hours").agg(
        F.max("slots").alias("peak_slots")
    )
    return counts.join(peaks, "expiry_hours").select(
        "expiry_hours", "emitted_rows", "orders_emitted",
        (F.col("_orders") - F.col("orders_emitted")).alias("orders_lost"), "peak_slots",
    )


def join_state_at_end(customers: DataFrame, orders: DataFrame, at: Column) -> DataFrame:
    """Per key: the customer and order slots after all input, and whether each is
    still live at ``at``.

    The last record of each side per key is a partial aggregation (max_by on the
    arrival order), so a hot key is reduced map-side.
    """
    def live(stamp: Column) -> Column:
        return stamp.isNotNull() & (stamp > at - F.make_dt_interval(secs=F.lit(TTL_SECONDS)))

    cust = customers.groupBy(F.col("id").alias("key")).agg(
        F.max_by(
            F.struct("name", "city", F.col("landed_at").alias("stamp")),
            F.struct("landed_at", "file_path", "line_no"),
        ).alias("c")
    )
    ords = orders.groupBy(F.col("customer_id").alias("key")).agg(
        F.max_by(
            F.struct("order_id", "amount", F.col("landed_at").alias("stamp")),
            F.struct("landed_at", "file_path", "line_no"),
        ).alias("o")
    )
    both = cust.join(ords, "key", "full")
    return both.select(
        "key",
        F.col("c.name").alias("name"),
        F.col("c.city").alias("city"),
        F.col("c.stamp").alias("customer_stamp"),
        F.col("o.order_id").alias("order_id"),
        F.col("o.amount").alias("amount"),
        F.col("o.stamp").alias("order_stamp"),
        live(F.col("c.stamp")).alias("customer_live"),
        live(F.col("o.stamp")).alias("order_live"),
    )
