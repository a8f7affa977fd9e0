"""API intake: raw request bodies turned into validated orders, lines, updates and sign-ups.

Bodies are parsed once into VARIANT values.  Requests are taken in
(received_at, request_id) order; new keys continue after the target
table's maximum key in that order (``assign_identity``), so results do not
depend on partitioning or retries.

All jobs work on one raw layer, a folder with the shop's tables, and decide
every request once (``decide_once``).  One job at a time may write a layer; a
job that stopped halfway is run again before another one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emporium.functions.bodies import (field_text, first_key, get, is_array, is_integer, is_object,
                                       is_string, parse_body)
from emporium.operators.dedupe import one_per_key
from emporium.operators.identity import assign_identity
from emporium.operators.joins import small_side
from emporium.operators.versions import current_versions
from emporium.session import ensure_checkpoint_dir, new_run_dir
from emporium.sources.lake import day_column, lake_path, read_written, replace_days, table_exists, write_table
from emporium.sources.tables import ShopTables
from emporium.specs import spec

REQUEST_ORDER = ["received_at", "request_id"]

# Required fields per endpoint and the JSON kind each must have.
REQUIRED_FIELDS: dict[str, list[tuple[str, str]]] = {
    "/orders": [("customer_id", "integer"), ("items", "array")],
    "/users": [("name", "string"), ("gender", "string"), ("email", "string"), ("phone", "string")],
    "/cart": [("order_id", "integer"), ("product_id", "integer"), ("quantity", "integer")],
    "/order_items": [("order_id", "integer"), ("product_id", "integer"), ("quantity", "integer")],
    "/orders/update": [("col_set", "object"), ("col_filter", "object")],
}

_KIND_CHECKS = {"integer": is_integer, "string": is_string, "array": is_array,
                "object": lambda v, p: is_object(v, p)}


def has_fields(v: Column, fields: list[tuple[str, str]]) -> Column:
    """True when every field is present, not null and of its kind."""
    cond = F.lit(True)
    for name, kind in fields:
        cond = cond & _KIND_CHECKS[kind](v, f"$.{name}")
    return cond


def requests(api_requests: DataFrame, *endpoints: str) -> DataFrame:
    """Distinct requests of the given endpoints with their parsed body ``v``."""
    rows = api_requests.where(F.col("endpoint").isin(*endpoints))
    return one_per_key(rows, "request_id").withColumn("v", parse_body("body"))


def _max_of(df: DataFrame, column: str) -> Column:
    return df.select(F.max(column)).scalar()


# ---------------------------------------------------------------------------
# The raw layer that requests change

# Requests may order more than the source's columns hold.
# Unit prices that follow from a subtotal need more decimals than cents to give it back.
WIDE_COLUMNS = {"total_amount": "decimal(22,2)", "quantity": "bigint", "price": "decimal(24,8)"}


def copy_tables(tables: ShopTables, raw: str, *names: str, by_day: bool = False) -> None:
    """Start a raw layer from source tables, with amounts wide enough for every order that can be accepted.

    ``by_day`` partitions the tables by the days of their cutoff columns, as the loads do.
    """
    for name in names:
        table = tables.table(name)
        wide = {c: F.col(c).cast(kind) for c, kind in WIDE_COLUMNS.items() if c in table.columns}
        write_table(table.withColumns(wide), f"{raw}/{name}", "overwrite",
                    day_partition_of=spec(name).cutoff_column if by_day else None)


def append_missing(rows: DataFrame, raw: str, name: str, *keys: str, new_id: str | None = None) -> None:
    """Append the rows whose ``keys`` a table of the raw layer lacks; ``new_id`` is numbered after its maximum.

    The first key only grows, so the table is read from the smallest new value
    on.  Values take the types of the table; one that does not fit is NULL there.
    A table partitioned by day stays so.
    """
    table = rows.sparkSession.read.parquet(f"{raw}/{name}")
    least = rows.select(F.min(keys[0])).scalar()
    rows = rows.join(table.where(F.col(keys[0]) >= least).select(*keys).distinct(), list(keys), "left_anti")
    if new_id:
        rows = assign_identity(rows, [*keys, "pos"], _max_of(table, new_id), new_id)
    typed = [F.col(c).try_cast(table.schema[c].dataType).alias(c) for c in spec(name).columns]
    time = spec(name).cutoff_column
    write_table(rows.select(*typed), f"{raw}/{name}", "append",
                day_partition_of=time if day_column(time) in table.columns else None)


def decide_once(api_requests: DataFrame, folder: str, decide: Callable[[DataFrame], DataFrame],
                publish: Callable[[DataFrame], None]) -> DataFrame:
    """Decide the requests that have no decision yet, publish what follows, and return all decisions so far.

    Decisions are written before they are published and logged afterwards.  A
    run that stopped in between is completed by the next one, so ``publish``
    must skip what its tables already hold.
    """
    spark = api_requests.sparkSession
    batch, log = f"{folder}/batch", f"{folder}/decisions"

    def undecided(rows: DataFrame) -> DataFrame:
        if not table_exists(spark, log):
            return rows
        return rows.join(spark.read.parquet(log).select("request_id"), "request_id", "left_anti")

    def complete() -> None:
        decisions = undecided(spark.read.parquet(batch))
        publish(decisions)
        write_table(decisions, log, "append")

    if table_exists(spark, batch):
        complete()
    write_table(decide(undecided(api_requests)), batch, "overwrite")
    complete()
    return spark.read.parquet(log)


# ---------------------------------------------------------------------------
# Request classification


def classify_requests(api_requests: DataFrame) -> DataFrame:
    """Every distinct request with ``status`` = valid, malformed or incomplete."""
    reqs = requests(api_requests, *REQUIRED_FIELDS.keys()).unionByName(
        one_per_key(api_requests.where(~F.col("endpoint").isin(*REQUIRED_FIELDS.keys())),
                    "request_id").withColumn("v", parse_body("body")))
    complete = F.lit(True)
    for endpoint, fields in REQUIRED_FIELDS.items():
        complete = F.when(F.col("endpoint") == endpoint, has_fields(F.col("v"), fields)).otherwise(complete)
    status = (F.when(~is_object(F.col("v")), "malformed")
               .when(~complete, "incomplete").otherwise("valid"))
    return reqs.select("request_id", "endpoint", "received_at", status.alias("status"))


def parse_api_requests(api_requests: DataFrame) -> DataFrame:
    c = classify_requests(api_requests)
    return c.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "incomplete").alias("incomplete"))


# ---------------------------------------------------------------------------
# Orders


ITEM = "struct<pos:int,product_id:bigint,quantity:bigint,unit_price:decimal(10,2),ok_product:boolean,ok_quantity:boolean>"


def price_order_requests(api_requests: DataFrame, products: DataFrame, customers: DataFrame,
                         shop_orders: DataFrame) -> DataFrame:
    """Decide every '/orders' request: accepted orders get an id, a line count and a total.

    Items are exploded, priced with a join to the products' current versions
    and re-aggregated per request (at most a few dozen items per request).
    """
    reqs = requests(api_requests, "/orders")
    v = F.col("v")
    items = (reqs.where(is_array(v, "$.items"))
             .select("request_id", F.posexplode(get(v, "$.items", "array<variant>")).alias("pos", "item")))
    items = items.select(
        "request_id", "pos",
        F.when(is_integer(F.col("item"), "$.product_id"), get(F.col("item"), "$.product_id", "bigint")).alias("product_id"),
        F.when(is_integer(F.col("item"), "$.quantity"), get(F.col("item"), "$.quantity", "bigint")).alias("quantity"))
    prices = current_versions(products, "price").select("product_id", F.col("price").alias("unit_price"))
    priced = items.join(prices, "product_id", "left")
    per_request = priced.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("unit_price").isNull()).alias("n_unknown"),
        F.count_if(F.col("quantity").isNull() | (F.col("quantity") < 1)).alias("n_bad_quantity"),
        F.sum(F.col("unit_price") * F.col("quantity")).try_cast("decimal(22,2)").alias("items_total"),
        F.sort_array(F.collect_list(F.struct("pos", "product_id", "quantity", "unit_price"))).alias("items"))
    known_customers = customers.select(F.col("customer_id").alias("_cid")).distinct()
    body_customer = F.when(is_integer(v, "$.customer_id"), get(v, "$.customer_id", "bigint"))
    j = (reqs.withColumn("customer_id", body_customer)
             .join(per_request, "request_id", "left")
             .join(known_customers, F.col("customer_id") == F.col("_cid"), "left"))
    reason = (F.when(~is_object(v), "malformed")
               .when(~has_fields(v, REQUIRED_FIELDS["/orders"]), "incomplete")
               .when(F.col("_cid").isNull(), "unknown_customer")
               .when(F.coalesce(F.col("n_unknown"), F.lit(0)) > 0, "unknown_product")
               .when(F.coalesce(F.col("n_bad_quantity"), F.lit(0)) > 0, "bad_quantity"))
    decided = j.select(
        "request_id", "received_at", "customer_id", reason.alias("reason"),
        F.coalesce("n_items", F.lit(0)).cast("int").alias("line_count"),
        F.when(F.col("n_items") > 0, F.col("items_total")).otherwise(0).cast("decimal(22,2)").alias("total_amount"),
        get(v, "$.total_amount", "decimal(22,2)").alias("client_total"),
        get(v, "$.order_date", "timestamp").alias("order_date"),
        get(v, "$.order_status", "string").alias("order_status"),
        get(v, "$.payment_method", "string").alias("payment_method"),
        "items")
    accepted = assign_identity(decided.where(F.col("reason").isNull()), REQUEST_ORDER,
                               _max_of(shop_orders, "order_id"), "order_id")
    rejected = decided.where(F.col("reason").isNotNull()).withColumn("order_id", F.lit(None).cast("bigint"))
    out = accepted.unionByName(rejected)
    return out.select(
        "request_id", F.col("reason").isNull().alias("accepted"), "reason", "order_id",
        F.when(F.col("reason").isNull(), F.col("line_count")).alias("line_count"),
        F.when(F.col("reason").isNull(), F.col("total_amount")).alias("total_amount"),
        "client_total", "received_at", "customer_id", "order_date", "order_status", "payment_method",
        "items")


ORDER_RESULT_COLUMNS = ["request_id", "accepted", "reason", "order_id", "line_count", "total_amount",
                        "client_total"]


def ingest_orders(api_requests: DataFrame, products: DataFrame, customers: DataFrame, raw: str) -> DataFrame:
    """Decide new order requests and append accepted orders and their priced lines to the raw layer.

    An omitted order date becomes the request's receive time.  Headers follow
    their lines, so an order that can be found is whole.
    """
    def publish(decisions: DataFrame) -> None:
        accepted = decisions.where("accepted").withColumn("created_at", F.col("received_at"))
        lines = accepted.select("order_id", "created_at", F.inline("items")).withColumnRenamed("unit_price", "price")
        append_missing(lines, raw, "order_items", "order_id", "created_at", new_id="order_item_id")
        append_missing(accepted.withColumn("order_date", F.coalesce("order_date", "received_at")), raw, "shop_orders",
                       "order_id")

    orders = api_requests.sparkSession.read.parquet(f"{raw}/shop_orders")
    return decide_once(api_requests, f"{raw}/intake/orders",
                       lambda new: price_order_requests(new, products, customers, orders), publish
                       ).select(*ORDER_RESULT_COLUMNS)


# ---------------------------------------------------------------------------
# Order lines


def judge_order_lines(api_requests: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every '/cart' and '/order_items' request with the reason for rejecting it (NULL if accepted).

    ``orders`` has one row for each ``order_id``, with ``since``: the request (received_at, request_id) that
    made the order, which later requests alone can find, or NULL for an order that was always there.
    """
    reqs = requests(api_requests, "/cart", "/order_items")
    v = F.col("v")
    fields = REQUIRED_FIELDS["/cart"]
    prods = products.select(F.col("product_id").alias("_pid")).distinct()
    known = orders.select(F.col("order_id").alias("_oid"), "since")
    j = (reqs.select("request_id", "endpoint", "received_at", "v", get(v, "$.order_id", "bigint").alias("order_id"),
                     get(v, "$.product_id", "bigint").alias("product_id"), get(v, "$.quantity", "bigint").alias("quantity"))
             .join(known, F.col("order_id") == F.col("_oid"), "left")
             .join(prods, F.col("product_id") == F.col("_pid"), "left"))
    reason = (F.when(~is_object(v), "malformed")
               .when(~has_fields(v, fields) | (F.col("quantity") < 1), "incomplete")
               .when(~exists_by_then("_oid"), "unknown_order")
               .when(F.col("_pid").isNull(), "unknown_product"))
    amount = F.when(F.col("endpoint") == "/order_items", get(v, "$.price", "decimal(18,2)"))
    return j.select("request_id", "received_at", reason.alias("reason"), "order_id", "product_id", "quantity",
                    amount.alias("line_amount"))


def exists_by_then(order_id: str) -> Column:
    """Whether a joined order was there before the request: ``since`` is NULL or earlier."""
    return F.col(order_id).isNotNull() & F.coalesce(F.col("since") < F.struct(*REQUEST_ORDER), F.lit(True))


def always_there(orders: DataFrame) -> DataFrame:
    return orders.select("order_id").distinct().withColumn(
        "since", F.lit(None).cast("struct<received_at:timestamp,request_id:bigint>"))


def decide_order_lines(api_requests: DataFrame, shop_orders: DataFrame, products: DataFrame,
                       order_items: DataFrame) -> DataFrame:
    """Decide '/cart' and '/order_items' requests; accepted ones get new order_item ids."""
    decided = judge_order_lines(api_requests, always_there(shop_orders), products)
    accepted = assign_identity(decided.where(F.col("reason").isNull()), REQUEST_ORDER,
                               _max_of(order_items, "order_item_id"), "order_item_id")
    rejected = decided.where(F.col("reason").isNotNull()).withColumn(
        "order_item_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected).select(
        "request_id", F.col("reason").isNull().alias("accepted"), "reason", "order_item_id", "order_id",
        "product_id", "quantity", "line_amount", "received_at")


def add_order_lines(api_requests: DataFrame, shop_orders: DataFrame, products: DataFrame, raw: str) -> DataFrame:
    """Append new accepted cart and order-line requests to the raw layer's order lines.

    Cart lines carry no price; order-line requests carry a line subtotal, stored
    as a unit price (subtotal / quantity).  Order headers are left unchanged.  The
    result shows a quantity beyond 32 bits as NULL; the stored line keeps it.
    """
    def publish(decisions: DataFrame) -> None:
        lines = decisions.where("accepted").withColumns({
            "price": F.try_divide("line_amount", "quantity"), "created_at": F.col("received_at")})
        append_missing(lines, raw, "order_items", "order_item_id")

    def decide(new: DataFrame) -> DataFrame:
        return decide_order_lines(new, shop_orders, products, new.sparkSession.read.parquet(f"{raw}/order_items"))

    decisions = decide_once(api_requests, f"{raw}/intake/order_lines", decide, publish).drop("received_at")
    return decisions.withColumn("quantity", F.col("quantity").try_cast("int"))


# ---------------------------------------------------------------------------
# Order updates

UPDATABLE = ("order_status", "payment_method")


def parse_updates(api_requests: DataFrame) -> DataFrame:
    """Every '/orders/update' request: the order, the column it sets and the value; ``reason`` if it can change nothing."""
    reqs = requests(api_requests, "/orders/update")
    column = first_key("body", "$.col_set")
    value = F.when(column == "order_status", field_text("body", "$.col_set.order_status")).otherwise(
        field_text("body", "$.col_set.payment_method"))
    allowed = column.isin(*UPDATABLE) & (first_key("body", "$.col_filter") == "order_id")
    order_id = get(F.col("v"), "$.col_filter.order_id", "bigint")
    reason = (F.when(~is_object(F.col("v")), "malformed").when(~F.coalesce(allowed, F.lit(False)), "not_allowed")
               .when(order_id.isNull(), "unknown_order"))
    return reqs.select(*REQUEST_ORDER, order_id.alias("order_id"), column.alias("column"), value.alias("value"),
                       reason.alias("reason"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The last update per order and column: ``order_id`` and, for each column, a struct with the new value (NULL when
    the column is not updated)."""
    latest = []
    for c in UPDATABLE:
        hit = F.col("column") == c
        latest.append(F.max_by(F.when(hit, F.struct(F.col("value").alias("value"))),
                               F.when(hit, F.struct(*REQUEST_ORDER))).alias(f"_{c}"))
    return updates.groupBy("order_id").agg(*latest)


def apply_updates(orders: DataFrame, latest: DataFrame) -> DataFrame:
    j = orders.join(latest, "order_id", "left")
    return j.select(*[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c)
                      if c in UPDATABLE else c for c in orders.columns])


def update_order_status(shop_orders: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Distinct orders with the latest update of each column applied; unknown ids change nothing."""
    return apply_updates(one_per_key(shop_orders, "order_id"),
                         latest_updates(parse_updates(api_requests).where("reason IS NULL")))


def change_orders(spark: SparkSession, raw: str, latest: DataFrame) -> None:
    """Apply updates to the raw layer's orders, rewriting only the days that hold one of them."""
    path = f"{raw}/shop_orders"
    days = read_written(spark, path, ["order_id", "created_at"]).join(latest, "order_id", "left_semi").select(F.to_date("created_at"))
    replace_days(spark, path, "created_at", days, lambda orders: apply_updates(orders, latest))


def update_orders(api_requests: DataFrame, raw: str) -> DataFrame:
    """Apply update requests to the raw layer's orders and return the distinct stored orders."""
    spark = api_requests.sparkSession
    change_orders(spark, raw, latest_updates(parse_updates(api_requests).where("reason IS NULL")))
    return one_per_key(read_written(spark, f"{raw}/shop_orders", spec("shop_orders").columns), "order_id")


# ---------------------------------------------------------------------------
# Sign-ups

SIGNUP_WIDTHS = {"name": 100, "gender": 1, "email": 100, "phone": 20, "country": 3}
CUSTOMER_FIELDS = ["name", "gender", "email", "phone", "country"]


def signup_rows(api_requests: DataFrame, customers: DataFrame, channels: DataFrame) -> DataFrame:
    """'/users' requests with their fields and the first failing rule that does not depend
    on other requests (NULL when none fails)."""
    reqs = requests(api_requests, "/users")
    v = F.col("v")
    fields = {c: get(v, f"$.{c}", "string") for c in CUSTOMER_FIELDS}
    channel_kind_null = F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.acquisition_channel_id", "variant")),
                                   F.lit("VOID")) == "VOID"
    channel = get(v, "$.acquisition_channel_id", "bigint")
    known = channels.select(F.col("channel_id").cast("bigint").alias("_ch")).distinct()
    rows = reqs.select("request_id", "received_at", "v",
                       *[e.alias(c) for c, e in fields.items()],
                       channel.alias("acquisition_channel_id"), channel_kind_null.alias("_no_channel"),
                       get(v, "$.registration_date", "timestamp").alias("registration_date"))
    rows = rows.join(small_side(known), F.col("acquisition_channel_id") == F.col("_ch"), "left")
    too_long = F.lit(False)
    for c, n in SIGNUP_WIDTHS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    channel_ok = F.col("_no_channel") | (is_integer(v, "$.acquisition_channel_id") & F.col("_ch").isNotNull())
    emails = customers.select(F.col("email").alias("_e")).where(F.col("_e").isNotNull()).distinct()
    phones = customers.select(F.col("phone").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    rows = (rows.join(emails, F.col("email") == F.col("_e"), "left")
                .join(phones, F.col("phone") == F.col("_p"), "left"))
    reason = (F.when(~is_object(v), "malformed")
               .when(~has_fields(v, REQUIRED_FIELDS["/users"]), "missing_field")
               .when(too_long, "too_long")
               .when(~channel_ok, "unknown_channel")
               .when(F.col("_e").isNotNull(), "duplicate_email")
               .when(F.col("_p").isNotNull(), "duplicate_phone"))
    return rows.select("request_id", "received_at", *CUSTOMER_FIELDS, "acquisition_channel_id",
                       "registration_date", reason.alias("reason"))


def resolve_signups(rows: DataFrame) -> DataFrame:
    """Apply "e-mail and phone unused by earlier accepted requests" in request order.

    Requests are decided in rounds.  In each round an undecided request is
    rejected when an accepted request already holds its e-mail (duplicate_email),
    or holds its phone while no earlier undecided request shares its e-mail
    (duplicate_phone); it is accepted when it is the earliest undecided request
    of both its e-mail and its phone and neither is taken.  The earliest
    undecided request is always decided, so the rounds end; their number is
    the longest chain of requests linked through shared e-mails and phones.
    Every round is checkpointed to the shared checkpoint folder.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.struct(*REQUEST_ORDER)
    cand = (rows.where(F.col("reason").isNull())
                .select("request_id", "email", "phone", order.alias("_ord")).checkpoint())
    decided = spark.createDataFrame([], "request_id bigint, reason string")
    while True:
        und = cand.join(decided, "request_id", "left_anti")
        if und.limit(1).count() == 0:
            break
        acc = cand.join(decided.where(F.col("reason") == "accepted"), "request_id", "left_semi")
        taken_e = acc.select(F.col("email").alias("_te")).distinct()
        taken_p = acc.select(F.col("phone").alias("_tp")).distinct()
        first_e = und.groupBy("email").agg(F.min("_ord").alias("_fe"))
        first_p = und.groupBy("phone").agg(F.min("_ord").alias("_fp"))
        j = (und.join(first_e, "email").join(first_p, "phone")
                .join(taken_e, F.col("email") == F.col("_te"), "left")
                .join(taken_p, F.col("phone") == F.col("_tp"), "left"))
        is_fe = F.col("_ord") == F.col("_fe")
        is_fp = F.col("_ord") == F.col("_fp")
        verdict = (F.when(F.col("_te").isNotNull(), "duplicate_email")
                    .when(is_fe & F.col("_tp").isNotNull(), "duplicate_phone")
                    .when(is_fe & is_fp, "accepted"))
        new = j.select("request_id", verdict.alias("reason")).where(F.col("reason").isNotNull())
        decided = decided.unionByName(new).checkpoint()
    return rows.join(decided.withColumnRenamed("reason", "_verdict"), "request_id", "left").select(
        *[c for c in rows.columns if c != "reason"],
        F.when(F.col("reason").isNotNull(), F.col("reason"))
         .when(F.col("_verdict") != "accepted", F.col("_verdict")).alias("reason"))


def decide_signups(api_requests: DataFrame, customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Every distinct '/users' request with its decision; accepted ones get new customer ids."""
    resolved = resolve_signups(signup_rows(api_requests, customers, channels))
    accepted = assign_identity(resolved.where(F.col("reason").isNull()), REQUEST_ORDER,
                               _max_of(customers, "customer_id"), "customer_id")
    rejected = resolved.where(F.col("reason").isNotNull()).withColumn(
        "customer_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected).withColumn("accepted", F.col("reason").isNull())


def register_customers(api_requests: DataFrame, channels: DataFrame, raw: str) -> DataFrame:
    """Decide new sign-ups and append accepted customers to the raw layer; the decisions keep every rejection.

    An omitted registration date becomes the request's receive time.
    """
    def publish(decisions: DataFrame) -> None:
        accepted = decisions.where("accepted")
        append_missing(accepted.withColumn("registration_date", F.coalesce("registration_date", "received_at")), raw,
                       "customers", "customer_id")

    def decide(new: DataFrame) -> DataFrame:
        return decide_signups(new, new.sparkSession.read.parquet(f"{raw}/customers"), channels)

    return decide_once(api_requests, f"{raw}/intake/signups", decide, publish).select(
        "request_id", "accepted", "reason", "customer_id")


# ---------------------------------------------------------------------------
# DuckDB statements

_J = "(CASE WHEN json_valid(body) THEN body END)"


def _kind_sql(path: str, kind: str) -> str:
    t = f"json_type({_J}, '{path}')"
    return {"integer": f"coalesce({t} IN ('UBIGINT', 'BIGINT'), false)",
            "string": f"coalesce({t} = 'VARCHAR', false)",
            "array": f"coalesce({t} = 'ARRAY', false)",
            "object": f"coalesce({t} = 'OBJECT', false)"}[kind]


def _complete_sql(endpoint: str) -> str:
    return " AND ".join(_kind_sql(f"$.{f}", k) for f, k in REQUIRED_FIELDS[endpoint])


_IS_OBJECT_SQL = f"coalesce(json_type({_J}) = 'OBJECT', false)"

PARSE_API_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_requests),
c AS (SELECT endpoint, CASE WHEN NOT {_IS_OBJECT_SQL} THEN 'malformed'
          WHEN NOT (CASE endpoint {' '.join(f"WHEN '{e}' THEN {_complete_sql(e)}" for e in REQUIRED_FIELDS)}
                    ELSE true END) THEN 'incomplete' ELSE 'valid' END AS status FROM r)
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'incomplete') AS incomplete
FROM c GROUP BY endpoint
"""

INGEST_ORDERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = '/orders'),
cur AS (SELECT product_id, price FROM (SELECT DISTINCT * FROM products)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY coalesce(updated_at, created_at) DESC,
            updated_at IS NOT NULL DESC, created_at DESC, price DESC, category_id DESC, name DESC,
            description DESC) = 1),
it AS (SELECT r.request_id, u.item FROM r,
       unnest(CASE WHEN {_kind_sql('$.items', 'array')} THEN json_extract({_J}, '$.items[*]') END) AS u(item)),
pi AS (SELECT it.request_id,
              CASE WHEN json_type(item, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.product_id') AS BIGINT) END AS product_id,
              CASE WHEN json_type(item, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.quantity') AS BIGINT) END AS quantity
       FROM it),
agg AS (SELECT pi.request_id, count(*) AS n, count(*) FILTER (WHERE cur.price IS NULL) AS unknown,
               count(*) FILTER (WHERE quantity IS NULL OR quantity < 1) AS badq,
               sum(cur.price * quantity) AS total
        FROM pi LEFT JOIN cur USING (product_id) GROUP BY 1),
d AS (SELECT r.request_id, r.received_at,
             CASE WHEN NOT {_IS_OBJECT_SQL} THEN 'malformed'
                  WHEN NOT ({_complete_sql('/orders')}) THEN 'incomplete'
                  WHEN CAST(json_extract({_J}, '$.customer_id') AS BIGINT) NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
                  WHEN coalesce(agg.unknown, 0) > 0 THEN 'unknown_product'
                  WHEN coalesce(agg.badq, 0) > 0 THEN 'bad_quantity' END AS reason,
             coalesce(agg.n, 0) AS n, coalesce(agg.total, 0) AS total,
             TRY_CAST(json_extract({_J}, '$.total_amount') AS DECIMAL(22,2)) AS client_total
      FROM r LEFT JOIN agg USING (request_id))
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(order_id) FROM shop_orders)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id) END AS order_id,
       CASE WHEN reason IS NULL THEN CAST(n AS INTEGER) END AS line_count,
       CASE WHEN reason IS NULL THEN CAST(total AS DECIMAL(22,2)) END AS total_amount, client_total
FROM d
"""

ADD_ORDER_LINES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_requests WHERE endpoint IN ('/cart', '/order_items')),
d AS (SELECT request_id, received_at,
             TRY_CAST(json_extract({_J}, '$.order_id') AS BIGINT) AS order_id,
             TRY_CAST(json_extract({_J}, '$.product_id') AS BIGINT) AS product_id,
             TRY_CAST(json_extract({_J}, '$.quantity') AS INTEGER) AS quantity,
             CASE WHEN endpoint = '/order_items' THEN TRY_CAST(json_extract({_J}, '$.price') AS DECIMAL(18,2)) END AS line_amount,
             CASE WHEN NOT {_IS_OBJECT_SQL} THEN 'malformed'
                  WHEN NOT ({_complete_sql('/cart')}) OR TRY_CAST(json_extract({_J}, '$.quantity') AS BIGINT) < 1 THEN 'incomplete'
                  WHEN TRY_CAST(json_extract({_J}, '$.order_id') AS BIGINT) NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
                  WHEN TRY_CAST(json_extract({_J}, '$.product_id') AS BIGINT) NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
             END AS reason
      FROM r)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(order_item_id) FROM order_items)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id) END AS order_item_id,
       order_id, product_id, quantity, line_amount
FROM d
"""

UPDATE_ORDER_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = '/orders/update'),
u AS (SELECT request_id, received_at, json_keys({_J}, '$.col_set')[1] AS col,
             json_keys({_J}, '$.col_filter')[1] AS fk,
             TRY_CAST(json_extract({_J}, '$.col_filter.order_id') AS BIGINT) AS order_id,
             CASE json_keys({_J}, '$.col_set')[1]
                  WHEN 'order_status' THEN json_extract_string({_J}, '$.col_set.order_status')
                  WHEN 'payment_method' THEN json_extract_string({_J}, '$.col_set.payment_method') END AS value
      FROM r WHERE {_IS_OBJECT_SQL} AND {_kind_sql('$.col_set', 'object')} AND {_kind_sql('$.col_filter', 'object')}),
last AS (SELECT order_id, col, value FROM u WHERE fk = 'order_id' AND col IN ('order_status', 'payment_method')
         AND order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id, col ORDER BY received_at DESC, request_id DESC) = 1)
SELECT o.order_id, o.customer_id, o.order_date,
       CASE WHEN s.order_id IS NOT NULL THEN s.value ELSE o.order_status END AS order_status,
       o.total_amount,
       CASE WHEN p.order_id IS NOT NULL THEN p.value ELSE o.payment_method END AS payment_method,
       o.created_at
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN last s ON s.order_id = o.order_id AND s.col = 'order_status'
LEFT JOIN last p ON p.order_id = o.order_id AND p.col = 'payment_method'
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def parse_api_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify requests, quarantine malformed and incomplete ones, and return counts per endpoint."""
    t = ShopTables(spark, source_dir)
    path = lake_path(spark, "intake", "request_status")
    write_table(classify_requests(t.api_requests), path, "overwrite")
    status = spark.read.parquet(path)
    write_table(status.where(F.col("status") != "valid")
                      .select("request_id", "endpoint", F.col("status").alias("reason"), "received_at"),
                lake_path(spark, "quarantine", "api_requests"), "overwrite")
    return status.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "incomplete").alias("incomplete"))


def ingest_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take all order requests into a fresh copy of the orders."""
    t, raw = ShopTables(spark, source_dir), new_run_dir(spark, "ingest_orders")
    copy_tables(t, raw, "shop_orders", "order_items")
    return ingest_orders(t.api_requests, t.products, t.customers, raw)


def add_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take all cart and order-line requests into a fresh copy of the order lines."""
    t, raw = ShopTables(spark, source_dir), new_run_dir(spark, "add_order_lines")
    copy_tables(t, raw, "order_items")
    return add_order_lines(t.api_requests, t.shop_orders, t.products, raw)


def update_order_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply update requests to a fresh copy of the orders."""
    t, raw = ShopTables(spark, source_dir), new_run_dir(spark, "update_order_status")
    write_table(t.shop_orders, f"{raw}/shop_orders", "overwrite")
    return update_orders(t.api_requests, raw)


def register_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take all sign-ups into a fresh copy of the customers."""
    t, raw = ShopTables(spark, source_dir), new_run_dir(spark, "register_customers")
    copy_tables(t, raw, "customers")
    return register_customers(t.api_requests, t.customer_acquisition_channels, raw)
