"""Load, warehouse refresh and reports, run in dependency order against a store.

``ShopPipeline`` owns one :class:`TableStore`: operational tables under
``operational/``, rejected rows under ``quarantine/``, the warehouse under
``warehouse/`` and published reports under ``reports/``. Every step is
insert-if-absent, so rerunning any step (after a crash or on the same
input) completes what is missing and changes nothing that was committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.operators.counts import labelled_counts
from martkit.operators.joins import left_join_nullable
from martkit.operators.keys import assign_keys, current_max
from martkit.operators.merge import update_from_latest
from martkit.operators.scd2 import merge_snapshot
from martkit.plans import load as L
from martkit.plans import reports as R
from martkit.plans import warehouse as W
from martkit.sources.raw import RawTables
from martkit.sources.schemas import OPERATIONAL, QUARANTINE, WAREHOUSE
from martkit.sources.store import TableStore

# Operational tables in load order (parents first), with their audit labels.
OPERATIONAL_ORDER = ("breed", "product_category", "product", "customer", "goat",
                     "order_header", "order_line", "rental")
WAREHOUSE_ORDER = ("dim_date", "dim_breed", "dim_goat", "dim_customer", "dim_product_category",
                   "dim_product", "bridge_order_goat", "fact_sales", "fact_rental")
#: The day after the last one with business in the shop's history.
REPORT_AS_OF = dt.date(2026, 1, 1)


class LoadFailed(RuntimeError):
    """The load could not complete; reports must not be published."""


def append_keyed(store: TableStore, path: str, table: str, rows: DataFrame, code: str, key: str,
                 order: list[str], all_new: bool = False) -> None:
    """Append rows with unknown ``code`` values to a warehouse table, with new surrogate keys.

    Keys of rows already stored never change; new keys exceed all of them.
    ``all_new`` says that no ``code`` of ``rows`` is stored yet.
    """
    existing = store.read(path, WAREHOUSE[table]) if store.exists(path) else None
    if existing is not None and not all_new:
        rows = rows.join(existing.select(code), code, "left_anti")
    start = current_max(existing, key) if existing is not None else 0
    keyed = assign_keys(rows, key, order, start_after=start)
    store.append(path, W.conform(keyed, table))


class ShopPipeline:
    """The shop's operational store and warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    # -- reading ------------------------------------------------------------
    def operational(self, name: str) -> DataFrame:
        return self.store.read(f"operational/{name}", OPERATIONAL[name])

    def quarantine(self, name: str) -> DataFrame:
        return self.store.read(f"quarantine/{name}", QUARANTINE)

    def warehouse(self, name: str) -> DataFrame:
        return self.store.read(f"warehouse/{name}", WAREHOUSE[name])

    def _known(self, name: str) -> DataFrame | None:
        return self.operational(name) if self.store.exists(f"operational/{name}") else None

    # -- load ---------------------------------------------------------------
    def commit_load(self, name: str, result: L.LoadResult) -> None:
        """Append a load's accepted rows and new quarantined rows, then release its intermediates.

        Rows that waited in quarantine for a parent leave it once they are accepted.
        """
        self.store.append(f"operational/{name}", result.accepted.select(*OPERATIONAL[name].fieldNames()))
        path, q = f"quarantine/{name}", result.quarantine
        if not self.store.exists(path):
            self.store.append(path, q)
        else:
            held = self.quarantine(name)
            loaded = self.operational(name).select(
                F.col(OPERATIONAL[name].names[0]).alias("key"), F.lit("foreign_key").alias("rule"))
            new = q.exceptAll(held)
            if held.join(loaded, ["key", "rule"], "left_semi").isEmpty():
                self.store.append(path, new)
            else:
                self.store.write_snapshot(path, held.join(loaded, ["key", "rule"], "left_anti").unionByName(new))
        result.release()

    def load_step(self, name: str, raw: RawTables) -> L.LoadResult:
        """Load one operational table from ``raw`` against the tables committed so far."""
        op, known = self.operational, self._known(name)
        if name == "breed":
            return L.load_breed(raw.breed, known)
        if name == "product_category":
            return L.load_category(raw.product_category, known)
        if name == "product":
            return L.load_product(raw.product, op("product_category"), known)
        if name == "customer":
            return L.load_customer(raw.shop_customer, known)
        if name == "goat":
            return L.load_goat(raw.goat, op("breed"), known)
        if name == "order_header":
            return L.load_order_header(raw.order_header, op("customer"), known)
        if name == "order_line":
            return L.load_order_line(raw.order_line, op("order_header"), op("goat"), op("product"), known)
        if name == "rental":
            return L.load_rental(raw.rental, op("customer"), op("goat"), known)
        raise KeyError(name)

    def load_table(self, name: str, raw: RawTables) -> None:
        """Validate and load one raw extract, whose parents are loaded, and commit it."""
        try:
            result = self.load_step(name, raw)
            unreadable = raw.unreadable("shop_customer" if name == "customer" else name)
            if unreadable is not None:
                columns = [c for c in unreadable.columns if c != "reason"]
                result.quarantine = result.quarantine.unionByName(L._quarantine(
                    unreadable.withColumnRenamed("reason", "__rule"), name, OPERATIONAL[name].names[0], columns))
            self.commit_load(name, result)
        except Exception as exc:
            raise LoadFailed(f"loading {name} failed: {exc}") from exc

    def load(self, raw: RawTables) -> DataFrame:
        """Validate and load the eight raw extracts, parents first; returns the audit."""
        for name in OPERATIONAL_ORDER:
            self.load_table(name, raw)
        return self.audit_operational()

    def audit_operational(self) -> DataFrame:
        return labelled_counts({n: self.operational(n) for n in OPERATIONAL_ORDER})

    def apply_order_updates(self, raw_orders: DataFrame) -> DataFrame:
        """Take status, payment and total of each loaded order from its latest valid extract.

        Customer and order date stay as loaded; no order is added or
        removed. The result is committed as a new snapshot, never over the
        one being read.
        """
        valid, _ = L.valid_orders(raw_orders)
        updated = update_from_latest(self.operational("order_header"), valid, ["order_code"], ["extracted_at"],
                                     ["status", "payment_method", "total_amount"])
        self.store.write_snapshot("operational/order_header", updated)
        return self.operational("order_header")

    # -- starting over --------------------------------------------------------
    def reset(self) -> DataFrame:
        """Recreate all 17 tables empty, with their columns and types; returns their row counts.

        Rejected rows, acceptance days and the progress of daily loads and
        goat snapshots go too, so the next load starts as in a new store. A
        table that is empty or absent is created.
        """
        empty = self.spark.createDataFrame
        for name in OPERATIONAL_ORDER:
            self.store.write_snapshot(f"operational/{name}", empty([], OPERATIONAL[name]))
            for kept in (f"quarantine/{name}", f"accepted_on/{name}"):
                if self.store.exists(kept):
                    self.store.write_snapshot(kept, self.store.read(kept).limit(0))
        for name in WAREHOUSE_ORDER:
            self.store.write_snapshot(f"warehouse/{name}", empty([], WAREHOUSE[name]))
        for marker in ("daily_load", "daily_files", "goat_snapshots"):
            self.store.put_marker(marker, "")
        return self.audit_operational().unionByName(self.audit_warehouse())

    # -- warehouse ----------------------------------------------------------
    def _append_with_keys(self, table: str, rows: DataFrame, code: str, key: str, order: list[str],
                          all_new: bool = False) -> None:
        append_keyed(self.store, f"warehouse/{table}", table, rows, code, key, order, all_new)

    def _not_yet_in(self, fact: str, rows: DataFrame, code: str) -> DataFrame:
        """``rows`` whose ``code`` the warehouse table ``fact`` doesn't hold; only that column of it is read."""
        stored = self.warehouse(fact).select(code)
        # The first build has nothing to compare with, so it needn't shuffle all rows for that.
        return rows if stored.isEmpty() else rows.join(stored, code, "left_anti")

    def _refresh_goats(self, raw: RawTables) -> None:
        breeds = self.operational("breed")
        snaps = W.valid_goat_snapshots(raw.goat, breeds)
        dim_breed = self.warehouse("dim_breed").select("breed_code", "breed_key")
        path = "warehouse/dim_goat"
        if self.warehouse("dim_goat").isEmpty():
            history = W.goat_history(snaps).join(dim_breed, "breed_code")
            keyed = assign_keys(history, "goat_key", ["goat_code", "valid_from"])
            self.store.write_snapshot(path, W.conform(keyed, "dim_goat"))
            self._remember_goats({r[0] for r in snaps.select("snapshot_date").distinct().collect()})
            return
        seen = {dt.date.fromisoformat(d) for d in (self.store.get_marker("goat_snapshots") or "").split()}
        merged = max(seen, default=None) or self.warehouse("dim_goat").agg(F.max("valid_from")).first()[0]
        # Snapshot dates are one per period (a handful per year), not per row.
        dates = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
        for day in dates:
            if day in seen or day == merged:
                continue
            if merged is not None and day < merged:
                # Versions after it are already numbered and in use, so a late snapshot is set aside, once.
                late = raw.goat.filter(F.col("snapshot_date") == F.lit(day))
                self.store.append("quarantine/dim_goat", L._quarantine(
                    L._reject(late, "late_snapshot"), "dim_goat", "goat_code", raw.goat.columns))
                seen.add(day)
                self._remember_goats(seen)
                continue
            dim = self.warehouse("dim_goat")
            snap = snaps.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
            kept, fresh = merge_snapshot(dim, snap, "goat_code", W.GOAT_TRACKED, day, merged)
            fresh = fresh.join(dim_breed, "breed_code").checkpoint(eager=True)
            # Every expired version is followed by a new one, so no new
            # version means the snapshot changed nothing.
            if not fresh.isEmpty():
                keyed = assign_keys(fresh, "goat_key", ["goat_code"], start_after=current_max(dim, "goat_key"))
                self.store.write_snapshot(
                    path, W.conform(kept, "dim_goat").unionByName(W.conform(keyed, "dim_goat")))
            merged = day
            seen.add(day)
            self._remember_goats(seen)

    def _remember_goats(self, days: set[dt.date]) -> None:
        """Keep the dates of the snapshots that were merged or set aside."""
        self.store.put_marker("goat_snapshots", "\n".join(sorted(d.isoformat() for d in days)))

    def _refresh_bridge(self, lines: DataFrame, dim_goat: DataFrame) -> None:
        """Append bridge rows of new goat ``lines``; their orders get all weights anew under the same keys."""
        path = "warehouse/bridge_order_goat"
        stored = self.warehouse("bridge_order_goat")
        fresh = self._not_yet_in("bridge_order_goat", lines.filter("goat_code IS NOT NULL"), "order_line_code")
        fresh = fresh.select("order_line_code", "order_code", "goat_code").checkpoint()
        # Of the lines stored already, only those of orders that gained one matter.
        gained = fresh.select("order_code").distinct()
        earlier = stored.join(gained, "order_code", "left_semi").select("order_line_code", "order_code", "goat_key").checkpoint()
        counts = fresh.select("order_code").unionByName(earlier.select("order_code")).groupBy("order_code").agg(
            F.count(F.lit(1)).alias("goats"))
        # Corrected first: a refresh stopped in between still finds the new lines, and does both again.
        if not earlier.isEmpty():
            now = earlier.join(counts, "order_code").select("order_line_code", W.goat_weight("goats").alias("weight"))
            bridge = self.warehouse("bridge_order_goat").join(now, "order_line_code", "left").withColumn(
                "weight_factor", F.coalesce("weight", "weight_factor"))
            self.store.write_snapshot(path, W.conform(bridge, "bridge_order_goat"))
        self._append_with_keys("bridge_order_goat", W.bridge_rows(fresh, dim_goat, counts), "order_line_code",
                               "bridge_key", ["order_line_code"], all_new=True)

    def refresh(self, raw: RawTables) -> DataFrame:
        """Build or extend the warehouse from the operational tables; returns the audit.

        Dimensions are committed before facts, so facts only ever point at
        committed dimension keys. Only lines and bookings that aren't facts
        yet are joined with the dimensions, however long the history is.
        """
        op = self.operational
        if self.warehouse("dim_date").isEmpty():
            self.store.write_snapshot("warehouse/dim_date", W.conform(W.dim_date(self.spark), "dim_date"))
        calendar = self.warehouse("dim_date")
        self._append_with_keys("dim_breed", W.breed_rows(op("breed")), "breed_code", "breed_key", ["breed_code"])
        self._refresh_goats(raw)
        self._append_with_keys("dim_customer", W.customer_rows(op("customer")), "customer_code",
                               "customer_key", ["customer_code"])
        self._append_with_keys("dim_product_category", W.category_rows(op("product_category")),
                               "category_code", "category_key", ["category_code"])
        self._append_with_keys("dim_product", W.product_rows(op("product"), self.warehouse("dim_product_category")),
                               "product_code", "product_key", ["product_code"])
        dim_goat = self.warehouse("dim_goat")
        lines = self._not_yet_in("fact_sales", op("order_line"), "order_line_code")
        sales, outside = W.sales_rows(lines, op("order_header"), calendar,
                                      self.warehouse("dim_customer"), self.warehouse("dim_product"), dim_goat)
        # Written before the facts: afterwards, these lines would no longer count as new.
        self.store.write_snapshot("violations/fact_sales", outside)
        self._append_with_keys("fact_sales", sales, "order_line_code", "sales_key", ["order_line_code"], all_new=True)
        self._refresh_bridge(op("order_line"), dim_goat)
        bookings = self._not_yet_in("fact_rental", op("rental"), "rental_code")
        rentals, outside = W.rental_rows(bookings, calendar, self.warehouse("dim_customer"), dim_goat)
        self.store.write_snapshot("violations/fact_rental", outside)
        self._append_with_keys("fact_rental", rentals, "rental_code", "rental_key", ["rental_code"], all_new=True)
        return self.audit_warehouse()

    def audit_warehouse(self) -> DataFrame:
        return labelled_counts({n: self.warehouse(n) for n in WAREHOUSE_ORDER})

    def publish_partitioned_facts(self) -> DataFrame:
        """Lay the facts out by year and month of their date, sorted by customer.

        Readers filtering on ``year_month`` only open matching folders. A
        digest of each month is kept, so the next publication overwrites
        only months whose rows changed. If months have vanished, as after a
        reset, the whole layout is written again. A stopped publication is
        completed by the next one, since digests are stored last.
        Returns (fact, year_month, rows) for every month.
        """
        calendar = self.warehouse("dim_date").select("date_key", F.date_format("full_date", "yyyy-MM").alias("year_month"))
        layouts = {
            "fact_sales": self.warehouse("fact_sales").join(F.broadcast(calendar), "date_key"),
            "fact_rental": self.warehouse("fact_rental").join(
                F.broadcast(calendar.withColumnRenamed("date_key", "start_date_key")), "start_date_key"),
        }
        counts = []
        for name, df in layouts.items():
            path, digests = self.store.table_path(f"published/{name}"), f"published_digests/{name}"
            columns = [c for c in df.columns if c != "year_month"]
            # Two sums of independent hashes tell changed months, in any row order.
            digest = [F.sum(F.xxhash64(F.lit(i), *columns).cast("decimal(20,0)")).alias(f"digest_{i}") for i in (0, 1)]
            now = df.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"), *digest).checkpoint()
            before = self.store.read(digests, now.schema)
            if before.join(now, "year_month", "left_anti").isEmpty():
                changed = now.join(before, now.columns, "left_anti").select("year_month")
                mode = "dynamic" if not before.isEmpty() else "static"
            else:
                changed, mode = now.select("year_month"), "static"
            if not changed.isEmpty():
                # Ranges let a large month span several tasks, and each file is sorted by customer.
                order = ["year_month", "customer_key"]
                laid_out = df.join(F.broadcast(changed), "year_month").repartitionByRange(*order).sortWithinPartitions(*order)
                laid_out.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("year_month").parquet(path)
                self.store.write_snapshot(digests, now)
            counts.append(now.select(F.lit(name).alias("fact"), "year_month", "rows"))
        return counts[0].unionByName(counts[1])

    def published(self, fact: str) -> DataFrame:
        """A fact table as last published, with its ``year_month``."""
        schema = StructType([*WAREHOUSE[fact].fields, StructField("year_month", StringType())])
        return self.spark.read.schema(schema).parquet(self.store.table_path(f"published/{fact}"))

    # -- warehouse tables with codes in place of keys ---------------------------
    def dim_goat_view(self) -> DataFrame:
        return self.warehouse("dim_goat").select(
            "goat_code", "breed_code", "name", "birth_date", "gender", "color", "health_status",
            "available", "valid_from", "valid_to", "is_current",
        )

    def fact_sales_view(self) -> DataFrame:
        """fact_sales with dimension keys resolved back to business codes."""
        f = self.warehouse("fact_sales")
        cust = self.warehouse("dim_customer").select("customer_key", "customer_code")
        prod = self.warehouse("dim_product").select("product_key", "product_code")
        goat = self.warehouse("dim_goat").select("goat_key", "goat_code", F.col("valid_from").alias("goat_valid_from"))
        named = left_join_nullable(left_join_nullable(f.join(cust, "customer_key"), prod, "product_key"),
                                   goat, "goat_key")
        return named.select(
            "order_line_code", "order_code", "date_key", "customer_code", "product_code", "goat_code",
            "goat_valid_from", "line_type", "quantity", "unit_price", "line_total", "payment_method", "order_status",
        )

    def fact_rental_view(self) -> DataFrame:
        f = self.warehouse("fact_rental")
        cust = self.warehouse("dim_customer").select("customer_key", "customer_code")
        goat = self.warehouse("dim_goat").select("goat_key", "goat_code", F.col("valid_from").alias("goat_valid_from"))
        return f.join(cust, "customer_key").join(goat, "goat_key").select(
            "rental_code", "start_date_key", "end_date_key", "customer_code", "goat_code", "goat_valid_from",
            "event_type", "rental_days", "rental_price", "rental_status",
        )

    def facts_by_batch(self, last_keys: dict[str, list[int]]) -> DataFrame:
        """``fact, code, batch, goat_valid_from, weight_factor`` of every fact.

        ``last_keys`` has the largest surrogate key of each fact table after
        each batch; a fact belongs to the first batch that reached its key.
        """
        versions = self.warehouse("dim_goat").select("goat_key", F.col("valid_from").alias("goat_valid_from"))
        weights = self.warehouse("bridge_order_goat").select(F.col("order_line_code").alias("code"), "weight_factor")
        parts = []
        for fact, ends in last_keys.items():
            rows = self.warehouse(fact)
            key, code = F.col(rows.columns[0]), "order_line_code" if fact == "fact_sales" else "rental_code"
            batch = sum((F.when(key > end, 1).otherwise(0) for end in ends), F.lit(1))
            rows = rows.select(F.lit(fact).alias("fact"), F.col(code).alias("code"), batch.cast("int").alias("batch"), "goat_key")
            parts.append(left_join_nullable(rows, versions, "goat_key").drop("goat_key"))
        sales, rentals = parts
        return sales.join(weights, "code", "left").unionByName(rentals, allowMissingColumns=True).select(
            "fact", "code", "batch", "goat_valid_from", "weight_factor")

    def bridge_view(self) -> DataFrame:
        b = self.warehouse("bridge_order_goat")
        goat = self.warehouse("dim_goat").select("goat_key", "goat_code")
        return b.join(goat, "goat_key").select("order_code", "goat_code", "weight_factor")

    # -- reports ------------------------------------------------------------
    def reports(self, as_of: dt.date = REPORT_AS_OF) -> dict[str, DataFrame]:
        op, wh = self.operational, self.warehouse
        return {
            "available_catalog": R.available_catalog(op("goat"), op("breed"), as_of),
            "customer_spend": R.customer_spend(op("customer"), op("order_header"), op("order_line"), op("rental")),
            "monthly_revenue": R.monthly_revenue(op("order_header"), op("order_line"), op("rental")),
            "rental_utilization": R.rental_utilization(op("goat"), op("breed"), op("rental")),
            "category_sales": R.category_sales(op("order_header"), op("order_line"), op("product"),
                                               op("product_category")),
            "sales_rollup": R.sales_rollup(wh("fact_sales"), wh("dim_date")),
            "rental_seasonality": R.rental_seasonality(wh("fact_rental"), wh("dim_date")),
            "breed_revenue": R.breed_revenue(wh("dim_breed"), wh("dim_goat"), wh("fact_sales"), wh("fact_rental")),
            "customer_ltv": R.customer_ltv(wh("dim_customer"), wh("fact_sales"), wh("fact_rental")),
            "category_share": R.category_share(wh("fact_sales"), wh("dim_date"), wh("dim_product"),
                                               wh("dim_product_category")),
        }

    def nightly(self, raw: RawTables, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
        """Load, refresh and publish every report, in that order; returns the sales rollup.

        A failed load raises :class:`LoadFailed` before the warehouse or any
        report is touched.
        """
        self.load(raw)
        self.refresh(raw)
        self.publish_reports(as_of)
        return self.report("sales_rollup").orderBy(
            F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col("line_type").asc_nulls_last())

    def publish_reports(self, as_of: dt.date = REPORT_AS_OF) -> None:
        """Write every report as a new snapshot under ``reports/``."""
        for name, df in self.reports(as_of).items():
            self.store.write_snapshot(f"reports/{name}", df)

    def report(self, name: str) -> DataFrame:
        return self.store.read(f"reports/{name}")
