"""Typed, validated loads of the raw extracts into the operational tables.

Each load cleans blanks, tags every raw row with the first rule it breaks,
keeps the first valid extract per business key (earliest ``extracted_at``
or snapshot), then checks references against parents already accepted.
Rows that fail go to a quarantine with their rule; valid rows that lost
the first-extract race are dropped duplicates. Loads are insert-if-absent:
given the operational table as it stands, only unknown keys are added.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import blank_to_null
from martkit.operators import hierarchy
from martkit.operators.dedup import first_per_key
from martkit.operators.joins import left_join_nullable
from martkit.operators.quality import first_failure
from martkit.plans.rules import (
    EVENT_TYPES,
    GENDERS,
    HEALTH_STATUSES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    RENTAL_STATUSES,
    SIZE_CATEGORIES,
)
from martkit.sources.schemas import OPERATIONAL, QUARANTINE


@dataclass
class LoadResult:
    """Rows a load adds to its operational table and rows it quarantines."""

    accepted: DataFrame
    quarantine: DataFrame
    persisted: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop intermediate results kept for writing both tables."""
        for df in self.persisted:
            df.unpersist()


def _kept(df: DataFrame) -> DataFrame:
    """``df`` persisted in partitions that follow its size.

    Spark otherwise keeps all partitions of the last shuffle in a persisted
    table, and each table written from it takes as many tasks and files.
    """
    conf, option = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(option)
    conf.set(option, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(option, before)


def _nn(*cols: str) -> list[tuple[str, Column]]:
    return [("not_null", F.col(c).isNull()) for c in cols]


def _len(**limits: int) -> list[tuple[str, Column]]:
    return [("length", F.char_length(F.col(c)) > n) for c, n in limits.items()]


def _dom(col: str, values) -> tuple[str, Column]:
    return ("domain", ~F.col(col).isin(list(values)))


def _quarantine(rows: DataFrame, tbl: str, key: str, raw_cols: list[str]) -> DataFrame:
    """Quarantine rows: table, rule, the row's key and the raw row as JSON."""
    return rows.select(
        F.lit(tbl).alias("tbl"),
        F.col("__rule").alias("rule"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in raw_cols if c != BATCH_DAY])).alias("raw_row"),
    )


def _split(raw: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    tagged = raw.withColumn("__rule", first_failure(checks))
    return tagged.filter(F.col("__rule").isNull()).drop("__rule"), tagged.filter(F.col("__rule").isNotNull())


def _reject(rows: DataFrame, rule: str) -> DataFrame:
    return rows.withColumn("__rule", F.lit(rule))


BATCH_DAY = "__batch_day"


def _out(df: DataFrame, table: str) -> DataFrame:
    """The operational columns of ``table``, plus the batch day when the input carries one."""
    extra = [BATCH_DAY] if BATCH_DAY in df.columns else []
    return df.select(*OPERATIONAL[table].fieldNames(), *extra)


def _unknown(winners: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """Winners whose key the operational table does not hold yet."""
    if known is None:
        return winners
    return winners.join(known.select(key), key, "left_anti")


def _refs_ok(df: DataFrame, refs: list[tuple[str, DataFrame, str, bool]]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``df`` by whether every reference names an accepted parent.

    ``refs`` holds (column, parent table, parent key, optional); an
    optional reference may be NULL. Parent keys are unique (they come from
    operational tables). All references are tagged in one pass, which is
    persisted so the accepted and rejected halves share it; it is returned
    third, for release once both are written.
    """
    out, oks = df, []
    for i, (col, parents, key, optional) in enumerate(refs):
        codes = parents.select(F.col(key).alias(col), F.lit(True).alias(f"__ok{i}"))
        # NULL references match nothing; they skip the shuffle instead of piling into one task.
        out = left_join_nullable(out, codes, col)
        ok = F.col(f"__ok{i}").isNotNull()
        oks.append(ok | F.col(col).isNull() if optional else ok)
    flag = oks[0]
    for ok in oks[1:]:
        flag = flag & ok
    tagged = _kept(out.withColumn("__refs_ok", flag).drop(*[f"__ok{i}" for i in range(len(refs))]))
    return (tagged.filter(F.col("__refs_ok")).drop("__refs_ok"),
            tagged.filter(~F.col("__refs_ok")).drop("__refs_ok"), tagged)


# -- breed ------------------------------------------------------------------

def valid_breeds(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw breed rows split into valid and invalid (tagged with their rule)."""
    clean = raw.withColumns({
        "origin_country": blank_to_null("origin_country"),
        "description": blank_to_null("description"),
    })
    return _split(clean, [
        *_nn("breed_code", "breed_name", "size_category"),
        *_len(breed_code=20, breed_name=100),
        _dom("size_category", SIZE_CATEGORIES),
    ])


def load_breed(raw: DataFrame, known: DataFrame | None = None) -> LoadResult:
    """Breeds: blank country/description become NULL; names are unique.

    Among valid rows sharing a breed name, the smallest code (by code
    point) is kept and the others are rejected as ``unique``.
    """
    cols = raw.columns
    valid, bad = valid_breeds(raw)
    winners = _unknown(first_per_key(valid, ["breed_code"], []), known, "breed_code")
    # Names already taken by known breeds, or by a smaller code in this batch.
    taken = winners.select("breed_name", "breed_code")
    if known is not None:
        taken = taken.unionByName(known.select("breed_name", F.lit("").alias("breed_code")))
    owner = taken.groupBy("breed_name").agg(F.min("breed_code").alias("__owner"))
    judged = winners.join(owner, "breed_name").withColumn("__keep", F.col("__owner") == F.col("breed_code"))
    accepted = _out(judged.filter("__keep"), "breed")
    lost = _reject(judged.filter(~F.col("__keep")).select(*cols), "unique")
    return LoadResult(accepted, _quarantine(bad.unionByName(lost), "breed", "breed_code", cols))


# -- product_category -------------------------------------------------------

def valid_categories(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw category rows split into valid and invalid (tagged with their rule)."""
    return _split(raw.withColumn("parent_category_code", blank_to_null("parent_category_code")), [
        *_nn("category_code", "category_name"),
        *_len(category_code=20, category_name=100),
    ])


def load_category(raw: DataFrame, known: DataFrame | None = None) -> LoadResult:
    """Categories: roots before children; a child needs an accepted parent.

    A blank parent means a root. Of several rows of one code a root wins.
    A category is accepted when its parent chain reaches a root; a child
    of a rejected parent is rejected too, as is any member of a cycle.
    """
    cols = raw.columns
    valid, bad = valid_categories(raw)
    winners = first_per_key(valid, ["category_code"], [F.col("parent_category_code").isNotNull()])
    winners = _unknown(winners, known, "category_code")
    # Known categories act as roots of the batch: their subtrees are accepted.
    tree_nodes = winners.select("category_code", "parent_category_code", "category_name")
    if known is not None:
        tree_nodes = tree_nodes.unionByName(
            known.select("category_code", F.lit(None).cast("string").alias("parent_category_code"),
                         "category_name")
        )
    reachable = hierarchy.resolve(tree_nodes, "category_code", "parent_category_code", "category_name")
    reached = reachable.select("category_code")
    accepted = _out(winners.join(reached, "category_code", "left_semi"), "product_category")
    orphans = winners.join(reached, "category_code", "left_anti")
    q = bad.unionByName(_reject(orphans.select(*cols), "foreign_key"))
    return LoadResult(accepted, _quarantine(q, "product_category", "category_code", cols))


# -- product ----------------------------------------------------------------

def valid_products(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw product rows split into valid and invalid (tagged with their rule)."""
    return _split(raw.withColumn("description", blank_to_null("description")), [
        *_nn("product_code", "category_code", "product_name", "unit_price", "unit"),
        *_len(product_code=20, product_name=150, unit=20),
        ("range", ~(F.col("unit_price") > 0)),
    ])


def load_product(raw: DataFrame, categories: DataFrame, known: DataFrame | None = None) -> LoadResult:
    """Products: first extract per code wins; price > 0; category must exist."""
    cols = raw.columns
    valid, bad = valid_products(raw)
    winners = _unknown(first_per_key(valid, ["product_code"], ["extracted_at"]), known, "product_code")
    ok, orphan, kept = _refs_ok(winners, [("category_code", categories, "category_code", False)])
    accepted = _out(ok, "product")
    q = bad.unionByName(_reject(orphan.select(*cols), "foreign_key"))
    return LoadResult(accepted, _quarantine(q, "product", "product_code", cols), [kept])


# -- customer ---------------------------------------------------------------

def valid_customers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw customer rows split into valid and invalid (tagged with their rule)."""
    return _split(raw.withColumns({"phone": blank_to_null("phone"), "address": blank_to_null("address")}), [
        *_nn("customer_code", "email", "first_name", "last_name", "registration_date"),
        *_len(customer_code=20, email=150, first_name=80, last_name=80, phone=30),
    ])


def load_customer(raw: DataFrame, known: DataFrame | None = None) -> LoadResult:
    """Customers: first extract wins; required fields; e-mail unique (exact).

    Of winners sharing an e-mail, the earliest extract, then the smallest
    code, is kept; an e-mail a known customer holds is taken.
    """
    cols = raw.columns
    valid, bad = valid_customers(raw)
    winners = _unknown(first_per_key(valid, ["customer_code"], ["extracted_at"]), known, "customer_code")
    claims = winners.select("email", F.struct(F.lit(1).alias("k"), "extracted_at", "customer_code").alias("__c"))
    if known is not None:
        claims = claims.unionByName(
            known.select("email", F.struct(
                F.lit(0).alias("k"), F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
                F.col("customer_code"),
            ).alias("__c"))
        )
    owner = claims.groupBy("email").agg(F.min("__c").alias("__owner"))
    judged = _kept(winners.join(owner, "email").withColumn(
        "__keep",
        (F.col("__owner.k") == 1) & (F.col("__owner.customer_code") == F.col("customer_code")),
    ))
    accepted = _out(judged.filter("__keep"), "customer")
    lost = _reject(judged.filter(~F.col("__keep")).select(*cols), "unique")
    return LoadResult(accepted, _quarantine(bad.unionByName(lost), "customer", "customer_code", cols), [judged])


# -- goat -------------------------------------------------------------------

def goat_checks() -> list[tuple[str, Column]]:
    return [
        *_nn("goat_code", "breed_code", "name", "birth_date", "gender", "health_status", "available"),
        *_len(goat_code=20, name=100),
        _dom("gender", GENDERS),
        _dom("health_status", HEALTH_STATUSES),
    ]


def clean_goat(raw: DataFrame) -> DataFrame:
    return raw.withColumn("color", blank_to_null("color"))


def valid_goats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw goat rows split into valid and invalid (tagged with their rule)."""
    return _split(clean_goat(raw), goat_checks())


def load_goat(raw: DataFrame, breeds: DataFrame, known: DataFrame | None = None) -> LoadResult:
    """Goats: each keeps the row of its first valid snapshot; breed must exist."""
    cols = raw.columns
    valid, bad = valid_goats(raw)
    winners = _unknown(first_per_key(valid, ["goat_code"], ["snapshot_date"]), known, "goat_code")
    ok, orphan, kept = _refs_ok(winners, [("breed_code", breeds, "breed_code", False)])
    accepted = _out(ok, "goat")
    q = bad.unionByName(_reject(orphan.select(*cols), "foreign_key"))
    return LoadResult(accepted, _quarantine(q, "goat", "goat_code", cols), [kept])


# -- order_header -----------------------------------------------------------

def order_checks() -> list[tuple[str, Column]]:
    return [
        *_nn("order_code", "customer_code", "order_date", "status", "payment_method", "total_amount"),
        *_len(order_code=20),
        _dom("status", ORDER_STATUSES),
        _dom("payment_method", PAYMENT_METHODS),
        ("range", ~(F.col("total_amount") >= 0)),
    ]


def valid_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw order rows split into valid and invalid (tagged with their rule)."""
    return _split(raw, order_checks())


def load_order_header(raw: DataFrame, customers: DataFrame, known: DataFrame | None = None) -> LoadResult:
    """Orders: first valid extract wins, so a later cancellation never reaches it."""
    cols = raw.columns
    valid, bad = valid_orders(raw)
    winners = _unknown(first_per_key(valid, ["order_code"], ["extracted_at"]), known, "order_code")
    ok, orphan, kept = _refs_ok(winners, [("customer_code", customers, "customer_code", False)])
    accepted = _out(ok, "order_header")
    q = bad.unionByName(_reject(orphan.select(*cols), "foreign_key"))
    return LoadResult(accepted, _quarantine(q, "order_header", "order_code", cols), [kept])


# -- order_line -------------------------------------------------------------

def clean_line(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"goat_code": blank_to_null("goat_code"),
                            "product_code": blank_to_null("product_code")})


def line_checks() -> list[tuple[str, Column]]:
    return [
        *_nn("order_line_code", "order_code", "quantity", "unit_price"),
        *_len(order_line_code=20),
        ("item_xor", F.col("goat_code").isNull() == F.col("product_code").isNull()),
        ("range", ~(F.col("quantity") > 0)),
        ("range", ~(F.col("unit_price") > 0)),
        ("range", line_total().isNull()),
    ]


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Stored line total: quantity times unit price, exact, as decimal(12,2); NULL if it doesn't fit."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)).try_cast("decimal(12,2)")


def valid_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw line rows split into valid and invalid (tagged with their rule)."""
    return _split(clean_line(raw), line_checks())


def load_order_line(raw: DataFrame, orders: DataFrame, goats: DataFrame, products: DataFrame,
                    known: DataFrame | None = None) -> LoadResult:
    """Lines: exactly one item, positive quantity and price, parents must exist.

    Codes compare exactly, so a lower-case product code matches nothing.
    """
    cols = raw.columns
    valid, bad = valid_lines(raw)
    winners = _unknown(first_per_key(valid, ["order_line_code"], ["extracted_at"]), known, "order_line_code")
    ok, orphans, kept = _refs_ok(winners, [("order_code", orders, "order_code", False),
                                     ("goat_code", goats, "goat_code", True),
                                     ("product_code", products, "product_code", True)])
    accepted = _out(ok.withColumn("line_total", line_total()), "order_line")
    orphans = orphans.select(*cols)
    q = bad.unionByName(_reject(orphans, "foreign_key"))
    return LoadResult(accepted, _quarantine(q, "order_line", "order_line_code", cols), [kept])


# -- rental -----------------------------------------------------------------

def rental_checks() -> list[tuple[str, Column]]:
    return [
        *_nn("rental_code", "customer_code", "goat_code", "rental_date", "return_date",
             "event_type", "rental_price", "status", "extracted_at"),
        *_len(rental_code=20),
        _dom("event_type", EVENT_TYPES),
        _dom("status", RENTAL_STATUSES),
        ("range", ~(F.col("rental_price") > 0)),
        ("dates_ordered", ~(F.col("return_date") >= F.col("rental_date"))),
    ]


def valid_rentals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, rental_checks())


def load_rental(raw: DataFrame, customers: DataFrame, goats: DataFrame,
                known: DataFrame | None = None) -> LoadResult:
    """Bookings: domains and dates checked; customer and goat must exist."""
    cols = raw.columns
    valid, bad = valid_rentals(raw)
    winners = _unknown(first_per_key(valid, ["rental_code"], ["extracted_at"]), known, "rental_code")
    ok, orphans, kept = _refs_ok(winners, [("customer_code", customers, "customer_code", False),
                                     ("goat_code", goats, "goat_code", False)])
    accepted = _out(ok, "rental")
    orphans = orphans.select(*cols)
    q = bad.unionByName(_reject(orphans, "foreign_key"))
    return LoadResult(accepted, _quarantine(q, "rental", "rental_code", cols), [kept])


def empty_quarantine(spark) -> DataFrame:
    return spark.createDataFrame([], QUARANTINE)
