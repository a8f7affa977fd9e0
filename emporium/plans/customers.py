"""Customer jobs: curation, the customer dimension and customer analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emporium.operators.components import connected_components
from emporium.functions.phones import country_key, dial_code_lookup, prefixed_phone
from emporium.functions.text import first_last_name
from emporium.functions.dates import month_start
from emporium.operators.joins import small_side
from emporium.sources.lake import lake_path, replace_and_read
from emporium.sources.tables import ShopTables

CURATED_COLUMNS = ["customer_id", "name", "first_name", "last_name", "gender", "email", "phone",
                   "country", "registration_date", "acquisition_channel_id"]

DIM_COLUMNS = ["customer_id", "name", "first_name", "last_name", "gender", "email", "phone",
               "country", "registration_date", "channel_id", "category", "channel_name",
               "description", "acq_channel_created_at", "created_at"]


def curate_customers(customers: DataFrame, dial_codes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw customers to curated customers.

    Exact duplicate rows count once (``dedupe=False`` keeps them).  Names are
    split into first and last token; phones without '+' get the dial code of
    their country (country matched after removing trailing spaces).  The
    dial-code lookup has one row per country code, so it is broadcast when
    its size check allows.
    """
    rows = customers.distinct() if dedupe else customers
    lookup = small_side(dial_code_lookup(dial_codes))
    joined = rows.join(lookup, country_key(rows["country"]) == lookup["code"], "left")
    first, last = first_last_name(joined["name"])
    return joined.select(
        "customer_id", "name",
        first.alias("first_name"), last.alias("last_name"),
        "gender", "email",
        prefixed_phone(joined["phone"], joined["dial_code"]).alias("phone"),
        "country", "registration_date", "acquisition_channel_id")


def dim_customers(curated: DataFrame, channels: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Curated customers left-joined to their acquisition channel, stamped with the load time.

    An unknown or NULL channel id keeps the row with NULL channel columns.
    ``created_at`` is ``run_ts`` truncated to whole seconds, equal in all rows.
    Channels are a short list, broadcast when their size check allows.
    """
    ch = small_side(channels.select(
        "channel_id", "category", "channel_name", "description",
        F.col("created_at").alias("acq_channel_created_at")))
    joined = curated.join(ch, curated["acquisition_channel_id"] == ch["channel_id"], "left")
    stamp = F.date_trunc("second", F.to_timestamp(F.lit(run_ts.isoformat(sep=" "))))
    return joined.select(
        *[c for c in DIM_COLUMNS if c not in ("created_at",)],
        stamp.alias("created_at"))


# DuckDB statement of the curated rows, over the raw tables as views.
CURATE_CUSTOMERS_SQL = r"""
WITH lookup AS (
    SELECT code, dial_code FROM dial_codes WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no) = 1),
rows AS (SELECT DISTINCT * FROM customers),
tok AS (
    SELECT r.*, l.dial_code,
           regexp_extract_all(r.name, '[^\s\pZ\x0b\x{85}\x1c-\x1f]+') AS t
    FROM rows r LEFT JOIN lookup l ON rtrim(r.country) = l.code)
SELECT customer_id, name, t[1] AS first_name, t[-1] AS last_name, gender, email,
       CASE WHEN starts_with(phone, '+') THEN phone ELSE dial_code || phone END AS phone,
       country, registration_date, acquisition_channel_id
FROM tok
"""

DIM_CUSTOMERS_SQL = r"""
WITH cur AS (""" + CURATE_CUSTOMERS_SQL + r""")
SELECT c.customer_id, c.name, c.first_name, c.last_name, c.gender, c.email, c.phone, c.country,
       c.registration_date, ch.channel_id, ch.category, ch.channel_name, ch.description,
       ch.created_at AS acq_channel_created_at,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM cur c LEFT JOIN customer_acquisition_channels ch ON c.acquisition_channel_id = ch.channel_id
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def curate_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the curated customers table (partitioned by registration day) and return it."""
    t = ShopTables(spark, source_dir)
    curated = curate_customers(t.customers, t.dial_codes)
    return replace_and_read(curated, lake_path(spark, "curated", "customers"),
                            day_partition_of="registration_date")


DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def dim_customers_job(spark: SparkSession, source_dir: str,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace the customer dimension (partitioned by registration day) and return it."""
    t = ShopTables(spark, source_dir)
    curated = curate_customers(t.customers, t.dial_codes)
    dim = dim_customers(curated, t.customer_acquisition_channels, run_ts)
    return replace_and_read(dim, lake_path(spark, "star", "dim_customers"),
                            day_partition_of="registration_date")


# ---------------------------------------------------------------------------
# Customer analyses


def registrations(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per customer id: its earliest registration and the acquiring channel.

    The channel is the smallest non-NULL ``acquisition_channel_id`` among the
    id's rows with that earliest date, kept only when it names a channel.
    A single ``min`` over (date, channel is NULL, channel) finds both in one
    map-side combined aggregate.
    """
    first = customers.groupBy("customer_id").agg(F.min(F.struct(
        F.col("registration_date").alias("reg"),
        F.col("acquisition_channel_id").isNull().alias("no_channel"),
        F.col("acquisition_channel_id").alias("ch"))).alias("m"))
    regs = first.select("customer_id", F.col("m.reg").alias("registration_date"), F.col("m.ch").alias("ch"))
    known = small_side(channels.select(F.col("channel_id").alias("ch"), "channel_name",
                                        F.col("channel_id")))
    return (regs.join(known, "ch", "left")
                .select("customer_id", "registration_date", "channel_id", "channel_name"))


def acquisition_trends(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """New and cumulative customers per acquisition channel and registration month."""
    regs = registrations(customers, channels)
    monthly = (regs.groupBy("channel_id", "channel_name",
                            month_start("registration_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    # One row per (channel, month): a small table, windowed per channel.
    w = Window.partitionBy("channel_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_customers", F.sum("new_customers").over(w).cast("bigint"))


def channel_cohort_retention(customers: DataFrame, channels: DataFrame,
                             shop_orders: DataFrame) -> DataFrame:
    """Per channel and registration-month cohort: customers, those who ordered, those who reordered."""
    from emporium.plans.sales import valid_orders

    regs = registrations(customers, channels).select(
        "customer_id", "channel_id", month_start("registration_date").alias("cohort_month"))
    counts = (valid_orders(shop_orders, "customer_id").where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    j = regs.join(counts, "customer_id", "left")
    return (j.groupBy("channel_id", "cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= 1).alias("customers_ordered"),
                 F.count_if(F.col("n") >= 2).alias("customers_repeat")))


MICROS_PER_DAY = 86_400_000_000


def reorder_gaps(shop_orders: DataFrame) -> DataFrame:
    """Per ordering customer: orders, first and last order time, and the typical gap.

    The typical reorder gap is the mean time between consecutive orders,
    (last - first) / (orders - 1), so it needs only a count, a minimum and a
    maximum per customer: one map-side combined aggregate, no per-customer
    window, and a customer with a very large share of the orders costs no
    more than any other.  Customers with a single order have no gap (NULL).
    """
    from emporium.plans.sales import valid_orders

    orders = (valid_orders(shop_orders, "customer_id", "created_at")
              .where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()))
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"))
    span = F.unix_micros("last_order_at") - F.unix_micros("first_order_at")
    return per.withColumn(
        "reorder_gap_days",
        F.when(F.col("orders") >= 2, span / F.lit(MICROS_PER_DAY) / (F.col("orders") - 1)))


def customer_churn_risk(customers: DataFrame, channels: DataFrame, shop_orders: DataFrame,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Per acquisition channel: repeat customers and those overdue for their next order.

    A repeat customer (two or more orders that are not cancelled) is at risk
    when the time since their last order exceeds their own typical reorder
    gap.  ``as_of`` defaults to the latest order time in the data, so the
    report is reproducible from the tables alone.  The comparison is made in
    whole microseconds, since * (orders - 1) > last - first, so it is exact.
    Customers missing from the customers table fall under a NULL channel.
    """
    from emporium.plans.sales import valid_orders

    gaps = reorder_gaps(shop_orders).where(F.col("orders") >= 2)
    if as_of is None:
        as_of_col = valid_orders(shop_orders, "created_at").select(F.max("created_at")).scalar()
    else:
        as_of_col = F.to_timestamp(F.lit(as_of.isoformat(sep=" ")))
    since = F.unix_micros(as_of_col) - F.unix_micros("last_order_at")
    span = F.unix_micros("last_order_at") - F.unix_micros("first_order_at")
    flagged = gaps.withColumn("at_risk", since * (F.col("orders") - 1) > span)
    regs = registrations(customers, channels).select("customer_id", "channel_id", "channel_name")
    return (flagged.join(regs, "customer_id", "left")
            .groupBy("channel_id", "channel_name")
            .agg(F.count(F.lit(1)).alias("repeat_customers"),
                 F.count_if("at_risk").alias("at_risk_customers"),
                 F.avg("reorder_gap_days").alias("avg_reorder_gap_days"))
            .withColumn("at_risk_share",
                        (F.col("at_risk_customers") / F.col("repeat_customers")).cast("double"))
            .select("channel_id", "channel_name", "repeat_customers", "at_risk_customers",
                    "at_risk_share", "avg_reorder_gap_days"))


VERSION_COLUMNS = ["name", "gender", "email", "phone", "country", "registration_date",
                   "acquisition_channel_id"]


def conflicting_customer_versions(customers: DataFrame) -> DataFrame:
    """Customer ids with several distinct rows and the columns in which those rows differ.

    A column differs when its non-NULL values are not all equal (min differs
    from max) or when it is NULL in some rows and not in others; this needs
    no distinct aggregates.
    """
    rows = customers.distinct()
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in VERSION_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    g = rows.groupBy("customer_id").agg(*aggs).where(F.col("versions") >= 2)
    differs = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                      | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))), F.lit(c))
               for c in sorted(VERSION_COLUMNS)]
    return g.select("customer_id", "versions", F.array_compact(F.array(*differs)).alias("columns_differing"))


def identity_keys(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """(customer_id, key) edges: normalized e-mail and phone digits of every customer row
    and every insert or update in the change feed."""
    from emporium.functions.text import digits_only

    cols = ["customer_id", "email", "phone"]
    rows = customers.select(*cols).unionByName(
        changes.where(F.col("op").isin("insert", "update")).select(*cols))
    email = F.lower(F.trim("email"))
    digits = digits_only("phone")
    keys = F.array_compact(F.array(
        F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
        F.when(F.length(digits) >= 6, F.concat(F.lit("p:"), digits))))
    return rows.select("customer_id", F.explode(keys).alias("key")).distinct()


def connected_identities(edges: DataFrame) -> DataFrame:
    """Connected groups of ids that share a key: ``customer_id, identity_id, identity_size``.

    Every id links to the smallest id that shares a key with it, so a key held
    by many ids adds one link for each, not one for each pair.
    """
    first = edges.groupBy("key").agg(F.min("customer_id").alias("first"))
    found = connected_components(edges.join(first, "key"), "customer_id", "first")
    labels = (edges.select("customer_id").distinct()
                   .join(found, F.col("customer_id") == F.col("node"), "left")
                   .select("customer_id", F.coalesce("component", "customer_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("identity_size"))
    return (labels.join(sizes, "label")
                  .select("customer_id", F.col("label").alias("identity_id"), "identity_size"))


def customer_identity_resolution(customers: DataFrame, changes: DataFrame) -> DataFrame:
    return connected_identities(identity_keys(customers, changes))


# DuckDB statements of the analyses.
REGISTRATIONS_SQL = """(
  SELECT r.customer_id, r.reg AS registration_date, ch.channel_id, ch.channel_name
  FROM (SELECT customer_id, min(registration_date) AS reg,
               min(acquisition_channel_id) FILTER (WHERE registration_date = mreg) AS ch
        FROM (SELECT *, min(registration_date) OVER (PARTITION BY customer_id) AS mreg FROM customers)
        GROUP BY customer_id) r
  LEFT JOIN customer_acquisition_channels ch ON ch.channel_id = r.ch)"""

ACQUISITION_TRENDS_SQL = f"""
WITH m AS (SELECT channel_id, channel_name,
                  CAST(date_trunc('month', timezone('UTC', registration_date)) AS DATE) AS month,
                  count(*) AS new_customers
           FROM {REGISTRATIONS_SQL} GROUP BY 1, 2, 3)
SELECT channel_id, channel_name, month, new_customers,
       sum(new_customers) OVER (PARTITION BY channel_id ORDER BY month) AS cumulative_customers
FROM m
"""

CHANNEL_COHORT_RETENTION_SQL = f"""
WITH n AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE customer_id IS NOT NULL AND lower(trim(order_status)) <> 'cancelled' GROUP BY 1)
SELECT r.channel_id, CAST(date_trunc('month', timezone('UTC', r.registration_date)) AS DATE) AS cohort_month,
       count(*) AS customers, count(*) FILTER (WHERE n.n >= 1) AS customers_ordered,
       count(*) FILTER (WHERE n.n >= 2) AS customers_repeat
FROM {REGISTRATIONS_SQL} r LEFT JOIN n USING (customer_id) GROUP BY 1, 2
"""


# Repeat customers per acquiring channel and those whose time since their last order exceeds their
# mean reorder gap, as of the latest order time.
CUSTOMER_CHURN_RISK_SQL = f"""
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders) WHERE lower(trim(order_status)) <> 'cancelled'),
o AS (SELECT customer_id, created_at FROM v WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT customer_id, count(*) AS n, epoch_us(min(created_at)) AS f, epoch_us(max(created_at)) AS l
      FROM o GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT customer_id, (l - f) / 86400000000.0 / (n - 1) AS gap,
             ((SELECT epoch_us(max(created_at)) FROM v) - l) * (n - 1) > (l - f) AS at_risk
      FROM c)
SELECT r.channel_id, r.channel_name, count(*) AS repeat_customers,
       count(*) FILTER (WHERE at_risk) AS at_risk_customers,
       CAST(count(*) FILTER (WHERE at_risk) AS DOUBLE) / count(*) AS at_risk_share,
       avg(gap) AS avg_reorder_gap_days
FROM g LEFT JOIN {REGISTRATIONS_SQL} r USING (customer_id)
GROUP BY 1, 2
"""

def _conflict_sql() -> str:
    cols = sorted(VERSION_COLUMNS)
    aggs = ", ".join(
        f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*))) AS d_{c}" for c in cols)
    arr = ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in cols)
    return f"""
WITH g AS (SELECT customer_id, count(*) AS versions, {aggs}
           FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, versions, list_filter([{arr}], lambda x: x IS NOT NULL) AS columns_differing FROM g
"""


CONFLICTING_CUSTOMER_VERSIONS_SQL = _conflict_sql()

CUSTOMER_IDENTITY_RESOLUTION_SQL = r"""
WITH RECURSIVE rows AS (
    SELECT customer_id, email, phone FROM customers
    UNION ALL SELECT customer_id, email, phone FROM customer_changes WHERE op IN ('insert', 'update')),
keys AS (
    SELECT DISTINCT customer_id, k FROM (
        SELECT customer_id, CASE WHEN length(lower(trim(email))) > 0 THEN 'e:' || lower(trim(email)) END AS k FROM rows
        UNION ALL
        SELECT customer_id, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 6
                                 THEN 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') END FROM rows)
    WHERE k IS NOT NULL),
pairs AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b USING (k)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS customer_id, min(b) AS identity_id, count(DISTINCT b) AS identity_size FROM reach GROUP BY a
"""


def acquisition_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return acquisition_trends(t.customers, t.customer_acquisition_channels).select(
        "channel_id", "channel_name", "month", "new_customers", "cumulative_customers")


def channel_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return channel_cohort_retention(t.customers, t.customer_acquisition_channels, t.shop_orders)


def customer_churn_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return customer_churn_risk(t.customers, t.customer_acquisition_channels, t.shop_orders)


def conflicting_customer_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_customer_versions(ShopTables(spark, source_dir).customers)


def customer_identity_resolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return customer_identity_resolution(t.customers, t.customer_changes)
