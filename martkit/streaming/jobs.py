"""Structured Streaming jobs over the raw extracts.

Every job reads its tables as streams, keeps what it must remember in
Spark's state store, and writes each micro-batch through ``foreachBatch``
into tables of a :class:`TableStore`; a checkpoint folder per job lets a
restarted stream resume without losing or repeating rows. Results never
depend on how rows are cut into micro-batches or the order they arrive in.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import month_label, second_comma_field
from martkit.operators.dedup import first_per_key
from martkit.operators.joins import left_join_nullable
from martkit.plans import load as L
from martkit.plans import warehouse as W
from martkit.plans.rules import ORDER_STATUSES, is_live
from martkit.sources.schemas import RAW
from martkit.sources.store import TableStore
from martkit.streaming.sources import AppendTable, UpsertTable, read_stream


def _run(query_builder, checkpoint: str, name: str) -> None:
    """Start a stream that processes everything available, then wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {q.exception()}")


def order_lines_dedup(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """The first extract of every order line code, however late it arrives.

    State holds the earliest row seen per code; a code's row is upserted
    only when an earlier extract shows up.
    """
    store = TableStore(spark, root)
    table = UpsertTable(store, "order_line_first", ["order_line_code"])
    cols = RAW["order_line"].fieldNames()
    lines = read_stream(spark, raw_dir, "order_line")
    first = lines.groupBy("order_line_code").agg(
        F.min(F.struct("extracted_at", *[c for c in cols if c not in ("order_line_code", "extracted_at")])).alias("w"))
    out = first.select("order_line_code", *[F.col(f"w.{c}").alias(c) for c in cols if c != "order_line_code"])
    _run(out.select(*cols).writeStream.outputMode("update").foreachBatch(table.upsert),
         f"{root}/_checkpoints/order_lines_dedup", "order_lines_dedup")
    return table.read().select(*cols)


def order_status_latest(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Latest status, payment and total per order, with first/last seen and version count."""
    store = TableStore(spark, root)
    table = UpsertTable(store, "order_status", ["order_code"])
    heads = read_stream(spark, raw_dir, "order_header").filter(F.col("status").isin(list(ORDER_STATUSES)))
    agg = heads.groupBy("order_code").agg(
        F.max(F.struct("extracted_at", "status", "payment_method", "total_amount")).alias("w"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        # Versions of one order are few, so the set of their times stays small.
        F.size(F.collect_set("extracted_at")).cast("long").alias("versions"),
    )
    out = agg.select("order_code", "w.status", "w.payment_method", "w.total_amount",
                     "first_seen", "last_seen", "versions")
    _run(out.writeStream.outputMode("update").foreachBatch(table.upsert),
         f"{root}/_checkpoints/order_status_latest", "order_status_latest")
    return table.read()


def daily_bookings(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Live bookings and revenue per day and event type, from each booking's latest valid row.

    A booking later cancelled leaves its day: the view aggregates the
    latest row of every booking, so retractions need no special case.
    """
    store = TableStore(spark, root)
    table = UpsertTable(store, "booking_latest", ["rental_code"])
    rows = read_stream(spark, raw_dir, "rental").filter(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
        & F.col("event_type").isin(list(L.EVENT_TYPES)) & F.col("status").isin(list(L.RENTAL_STATUSES))
        & (F.col("rental_price") > 0)
    )
    latest = rows.groupBy("rental_code").agg(
        F.max(F.struct("extracted_at", "rental_date", "event_type", "rental_price", "status")).alias("w"))
    out = latest.select("rental_code", "w.rental_date", "w.event_type", "w.rental_price", "w.status")
    _run(out.writeStream.outputMode("update").foreachBatch(table.upsert),
         f"{root}/_checkpoints/daily_bookings", "daily_bookings")
    return table.read().filter(is_live("status")).groupBy("rental_date", "event_type").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("rental_price").cast("decimal(20,2)").alias("revenue"))


def quarantine_lines(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Invalid order lines routed to a quarantine table as they arrive; valid ones pass on.

    The reason is the first failing check: quantity, then price, then item.
    """
    store = TableStore(spark, root)
    quarantine = AppendTable(store, "line_quarantine")
    passed = AppendTable(store, "line_valid")
    lines = read_stream(spark, raw_dir, "order_line")
    goat_set = F.col("goat_code").isNotNull() & (F.col("goat_code") != "")
    product_set = F.col("product_code").isNotNull() & (F.col("product_code") != "")
    reason = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("quantity"))
        .when(F.col("unit_price") <= 0, F.lit("price"))
        .when(goat_set == product_set, F.lit("item"))
    )
    tagged = lines.withColumn("reason", reason)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine.append(batch.filter(F.col("reason").isNotNull()).select("order_line_code", "extracted_at", "reason"),
                          batch_id)
        passed.append(batch.filter(F.col("reason").isNull()).drop("reason"), batch_id)
        batch.unpersist()

    _run(tagged.writeStream.foreachBatch(route), f"{root}/_checkpoints/quarantine_lines", "quarantine_lines")
    return quarantine.read().distinct()


def rental_weeks_with_watermark(spark: SparkSession, raw_dir: str, root: str, late_days: int = 30) -> DataFrame:
    """Bookings per start week (Monday to Sunday), dropping rows more than ``late_days`` behind.

    The watermark trails the latest rental date seen by ``late_days``; a
    row whose week already closed behind it is dropped, and the state of
    closed weeks is released.
    """
    store = TableStore(spark, root)
    table = UpsertTable(store, "rental_weeks", ["week_start"])
    rows = read_stream(spark, raw_dir, "rental").filter(F.col("rental_date").isNotNull())
    rows = rows.withColumn("event_time", F.col("rental_date").cast("timestamp"))
    weekly = rows.withWatermark("event_time", f"{late_days} days").groupBy(
        # 1970-01-01 was a Thursday; shifting by four days starts weeks on Monday.
        F.window("event_time", "7 days", startTime="4 days")
    ).agg(
        F.approx_count_distinct("rental_code", 0.01).alias("bookings_est"),
        F.count(F.lit(1)).alias("rows"),
    )
    out = weekly.select(F.to_date(F.col("window.start")).alias("week_start"), "bookings_est", "rows")
    _run(out.writeStream.outputMode("update").foreachBatch(table.upsert),
         f"{root}/_checkpoints/rental_weeks", "rental_weeks")
    return table.read()


def customer_changes(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Current customers: identity from the first extract, contact data from the latest."""
    store = TableStore(spark, root)
    table = UpsertTable(store, "customer_current", ["customer_code"])
    rows = read_stream(spark, raw_dir, "shop_customer")
    agg = rows.groupBy("customer_code").agg(
        F.min(F.struct("extracted_at", "email", "first_name", "last_name", "registration_date")).alias("first"),
        F.max(F.struct("extracted_at", "phone", "address")).alias("last"),
        F.size(F.collect_set("extracted_at")).cast("long").alias("__versions"),
    )
    out = agg.select(
        "customer_code", "first.email", "first.first_name", "first.last_name", "first.registration_date",
        "last.phone", "last.address", second_comma_field(F.col("last.address")).alias("city"),
        (F.col("__versions") - 1).alias("changes"),
    )
    _run(out.writeStream.outputMode("update").foreachBatch(table.upsert),
         f"{root}/_checkpoints/customer_changes", "customer_changes")
    return table.read()


def goat_history(spark: SparkSession, raw_dir: str, root: str, breeds: DataFrame) -> DataFrame:
    """Versions of every goat from snapshots that arrive late, in pieces or out of order.

    State holds a goat's valid snapshot rows, one a snapshot. A micro-batch
    works out the versions of just the goats it brought rows of, and replaces
    each such goat's versions as a whole, so that a late snapshot may add,
    split, move or remove some.
    """
    table = UpsertTable(TableStore(spark, root), "goat_versions", ["goat_code"])
    valid, _ = L.valid_goats(read_stream(spark, raw_dir, "goat"))
    cols = [c for c in RAW["goat"].fieldNames() if c != "goat_code"]
    known = valid.join(breeds.select("breed_code"), "breed_code", "left_semi").groupBy("goat_code").agg(
        F.collect_set(F.struct(*cols)).alias("snapshots"))

    def replace_versions(batch: DataFrame, batch_id: int) -> None:
        snapshots = first_per_key(batch.select("goat_code", F.inline("snapshots")), ["goat_code", "snapshot_date"], [])
        versions = W.goat_history(snapshots)
        whole = F.struct(*[c for c in versions.columns if c != "goat_code"])
        table.upsert(versions.groupBy("goat_code").agg(F.sort_array(F.collect_list(whole)).alias("versions")), batch_id)

    _run(known.writeStream.outputMode("update").foreachBatch(replace_versions),
         f"{root}/_checkpoints/goat_history", "goat_history")
    return table.read().select("goat_code", F.inline("versions"))


def monthly_sales(spark: SparkSession, raw_dir: str, root: str, customers: DataFrame, goats: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Running monthly goat and product sales from the line and header streams.

    Lines and headers may arrive in any order. Each micro-batch appends
    its valid rows (tagged with whether their references exist) to
    candidate tables, then recomputes the contribution of just the orders
    it touched: first valid header, first valid line per code, live and
    accepted only. Month totals sum the latest contribution of each order.
    """
    store = TableStore(spark, root)
    contrib = UpsertTable(store, "order_contribution", ["order_code"])
    cust = customers.select(F.col("customer_code").alias("__c")).distinct().withColumn("cust_ok", F.lit(True))
    goat_ok = goats.select("goat_code").distinct().withColumn("goat_ok", F.lit(True))
    prod_ok = products.select("product_code").distinct().withColumn("prod_ok", F.lit(True))

    heads_valid, _ = L.valid_orders(read_stream(spark, raw_dir, "order_header"))
    heads = heads_valid.join(cust, F.col("customer_code") == F.col("__c"), "left").select(
        "order_code", "order_date", "status", "extracted_at", F.coalesce("cust_ok", F.lit(False)).alias("ok"))
    lines_valid, _ = L._split(L.clean_line(read_stream(spark, raw_dir, "order_line")), L.line_checks())
    # Most lines have no goat; their NULLs must not meet in one task.
    checked = left_join_nullable(lines_valid.withColumn("line_total", L.line_total()), goat_ok, "goat_code")
    lines = (
        left_join_nullable(checked, prod_ok, "product_code")
        .select("order_line_code", "order_code", "goat_code", "line_total", "extracted_at",
                ((F.col("goat_code").isNull() | F.col("goat_ok").isNotNull())
                 & (F.col("product_code").isNull() | F.col("prod_ok").isNotNull())).alias("ok"))
    )
    header_log = AppendTable(store, "header_candidates", heads.schema)
    line_log = AppendTable(store, "line_candidates", lines.schema)

    def recompute(batch_id: int, touched: DataFrame) -> None:
        # Rows of a replayed batch do no harm: one row per key is taken anyway.
        h = first_per_key(header_log.rows().join(touched, "order_code", "left_semi"), ["order_code"], ["extracted_at"])
        h = h.filter(F.col("ok") & is_live("status"))
        ln = first_per_key(line_log.rows().join(touched, "order_code", "left_semi"),
                           ["order_line_code"], ["extracted_at"]).filter("ok")
        goat = F.col("goat_code").isNotNull()
        sums = ln.groupBy("order_code").agg(
            F.sum(F.when(goat, F.col("line_total"))).alias("goat_sales"),
            F.sum(F.when(~goat, F.col("line_total"))).alias("product_sales"))
        rows = touched.join(h.select("order_code", "order_date"), "order_code", "left").join(sums, "order_code", "left")
        contrib.upsert(rows.select("order_code", month_label("order_date").alias("month"), "goat_sales",
                                   "product_sales"), batch_id)

    # Contributions are versioned by the time they were computed, so the
    # latest recomputation of an order wins whichever stream triggered it.
    def on_heads(batch: DataFrame, batch_id: int) -> None:
        header_log.append(batch, batch_id)
        if store.exists(line_log.name):  # without any lines, no order contributes; lines that come later find these headers
            recompute(time.time_ns(), batch.select("order_code").distinct())

    def on_lines(batch: DataFrame, batch_id: int) -> None:
        line_log.append(batch, batch_id)
        recompute(time.time_ns(), batch.select("order_code").distinct())

    # The two streams run one after the other, so their upserts never race.
    _run(heads.writeStream.foreachBatch(on_heads), f"{root}/_checkpoints/monthly_sales_heads", "monthly_sales_heads")
    _run(lines.writeStream.foreachBatch(on_lines), f"{root}/_checkpoints/monthly_sales_lines", "monthly_sales_lines")
    if not store.exists(contrib.name):
        return spark.createDataFrame([], "month string, goat_sales decimal(22,2), product_sales decimal(22,2)")
    live = contrib.read().filter(F.col("month").isNotNull() & (F.col("goat_sales").isNotNull()
                                                               | F.col("product_sales").isNotNull()))
    return live.groupBy("month").agg(
        F.coalesce(F.sum("goat_sales"), F.lit(0)).cast("decimal(22,2)").alias("goat_sales"),
        F.coalesce(F.sum("product_sales"), F.lit(0)).cast("decimal(22,2)").alias("product_sales"))
