"""Batch jobs built on the write layer, one per table-lifecycle pattern.

Each job takes the session and the folder holding its source Parquet
datasets, runs in a fresh database of its own (created under the session's
storage root, see ``catalog.storage_root``), and returns the written table
read back as a lazy DataFrame. The tables outlive the call, so the result
can be evaluated later; scratch databases are dropped before returning and
their results are published elsewhere first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.catalog import (
    create_database,
    create_located_database,
    database_exists,
    database_info,
    describe_table,
    drop_database,
    drop_table,
    partition_columns,
    scratch_database,
    storage_root,
    table_exists,
    unique_name,
)
from tablewright.operators.compaction import compact_table, table_files
from tablewright.operators.contracts import PartitionMismatch, SchemaMismatch
from tablewright.operators.names import qualified
from tablewright.operators.transform import Input, Output, transformation
from tablewright.operators.writer import save
from tablewright.sources.reader import read_source, read_table

LARGE_FINISHED = "o_orderstatus = 'F' AND o_totalprice > 100000"


def expect_refusal(action: Callable[[], object], *errors: type[BaseException]) -> BaseException:
    """Run ``action`` and return the error it raised; fail if it did not raise one of ``errors``."""
    try:
        action()
    except errors as exc:
        return exc
    raise AssertionError(f"expected {', '.join(e.__name__ for e in errors)} but the call succeeded")


def _columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns in a fixed order (partition columns are stored last)."""
    return df.select(*names)


def _new_database(spark: SparkSession, prefix: str) -> str:
    return create_located_database(spark, prefix)


# ---------------------------------------------------------------------------
# Scans


CUSTOMER_SCAN_SQL = "SELECT * FROM customer"


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save ``customer`` into a fresh database and scan it back whole."""
    customer = read_source(spark, source_dir, "customer")
    db = _new_database(spark, "table_scan")
    save(customer, db, "customer")
    expect_refusal(lambda: read_table(spark, db, "no_such_table"), Exception)
    return _columns(read_table(spark, db, "customer"), customer.columns)


LARGE_FINISHED_ORDERS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'F' AND o_totalprice > 100000"


def filtered_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders saved by status, read back through a predicate pushed to the scan."""
    orders = read_source(spark, source_dir, "orders")
    db = _new_database(spark, "filtered_scan")
    save(orders, db, "orders", partition_cols=["o_orderstatus"])
    options: dict[str, object] = {}
    result = read_table(spark, db, "orders", predicate=LARGE_FINISHED, options=options)
    if options:
        raise AssertionError("the read modified the caller's options")
    return _columns(result, orders.columns)


# ---------------------------------------------------------------------------
# Creates and inserts


ORDER_CUSTOMERS_SQL = "SELECT o_orderkey, o_custkey FROM orders"


def align_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append rows whose columns arrive in another order; they land by name."""
    orders = read_source(spark, source_dir, "orders").select("o_orderkey", "o_custkey")
    db = _new_database(spark, "align_columns")
    save(orders.where(F.col("o_orderkey") % 2 == 0), db, "order_customers")
    odd = orders.where(F.col("o_orderkey") % 2 != 0).select("o_custkey", "o_orderkey")
    save(odd, db, "order_customers", mode="append")
    return read_table(spark, db, "order_customers")


NATION_TWICE_SQL = "SELECT * FROM nation UNION ALL SELECT * FROM nation"


def save_create_or_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append twice to an absent table: the first save creates, the second inserts."""
    nation = read_source(spark, source_dir, "nation")
    db = _new_database(spark, "create_or_insert")
    if table_exists(spark, db, "nation"):
        raise AssertionError("table exists before the first save")
    first = save(nation, db, "nation", mode="append")
    second = save(nation, db, "nation", mode="append")
    if not first.created or second.created:
        raise AssertionError("first save must create and the second insert")
    expect_refusal(lambda: save(nation, db, "nation", mode="merge"), ValueError)
    expect_refusal(lambda: save(nation, db, "nation", mode="append", format="csv"), NotImplementedError)
    return read_table(spark, db, "nation")


PART_SQL = "SELECT * FROM part"


def create_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a managed Parquet table from ``part``."""
    part = read_source(spark, source_dir, "part")
    db = _new_database(spark, "create_table")
    save(part, db, "part")
    return read_table(spark, db, "part")


LINEITEM_BY_FLAGS_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       NULLIF(l_returnflag, '') AS l_returnflag, NULLIF(l_linestatus, '') AS l_linestatus, l_shipdate
FROM lineitem
"""


def create_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create ``lineitem`` partitioned by return flag, then line status."""
    lineitem = read_source(spark, source_dir, "lineitem")
    db = _new_database(spark, "create_partitioned")
    save(lineitem, db, "lineitem", partition_cols=["l_returnflag", "l_linestatus"])
    if partition_columns(spark, db, "lineitem") != ["l_returnflag", "l_linestatus"]:
        raise AssertionError("partition columns are not stored in the requested order")
    return _columns(read_table(spark, db, "lineitem"), lineitem.columns)


OPEN_ORDERS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'O'"


def overwrite_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save all orders, then replace them with the open ones."""
    orders = read_source(spark, source_dir, "orders")
    db = _new_database(spark, "overwrite_table")
    save(orders, db, "orders")
    save(orders.where(F.col("o_orderstatus") == "O"), db, "orders", mode="overwrite")
    return read_table(spark, db, "orders")


ORDERS_PLUS_FINISHED_SQL = "SELECT * FROM orders UNION ALL SELECT * FROM orders WHERE o_orderstatus = 'F'"


def append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save all orders, then append the finished ones again; duplicates stay."""
    orders = read_source(spark, source_dir, "orders")
    db = _new_database(spark, "append_table")
    save(orders, db, "orders")
    save(orders.where(F.col("o_orderstatus") == "F"), db, "orders", mode="append")
    return read_table(spark, db, "orders")


def _with_session_overwrite_mode(spark: SparkSession, preset: str, action: Callable[[], object]) -> None:
    """Run ``action`` with the session's partition-overwrite setting preset; check it is restored."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, preset)
    try:
        action()
        if spark.conf.get(key).lower() != preset.lower():
            raise AssertionError("the session partition-overwrite setting was not restored")
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


CLICK_EVENTS_SQL = "SELECT * FROM events WHERE event_type = 'click'"


def overwrite_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a whole partitioned table with clicks; all other partitions disappear."""
    events = read_source(spark, source_dir, "events")
    db = _new_database(spark, "overwrite_partitioned")
    save(events, db, "events", partition_cols=["event_type"])
    clicks = events.where(F.col("event_type") == "click")
    # Even with the session preset to dynamic, a plain overwrite replaces everything.
    _with_session_overwrite_mode(spark, "dynamic", lambda: save(clicks, db, "events", mode="overwrite"))
    return _columns(read_table(spark, db, "events"), events.columns)


RELOADED_EVENTS_SQL = """
SELECT event_id, ts, user_id, NULLIF(event_type, '') AS event_type, value, props
FROM events
WHERE event_type IS DISTINCT FROM 'click' OR event_id % 2 = 0
"""


def overwrite_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload only the click partition (even ids); other partitions stay; repeating the reload changes nothing."""
    events = read_source(spark, source_dir, "events")
    db = _new_database(spark, "overwrite_partitions")
    save(events, db, "events", partition_cols=["event_type"])
    reload = events.where((F.col("event_type") == "click") & (F.col("event_id") % 2 == 0))

    def reload_twice() -> None:
        save(reload, db, "events", mode="overwrite_partitions")
        save(reload, db, "events", mode="overwrite_partitions")

    # Even with the session preset to static, only incoming partitions are replaced.
    _with_session_overwrite_mode(spark, "static", reload_twice)
    # The mode is refused on an unpartitioned table (an empty one, defined without a job, shows it).
    spark.sql(f"CREATE TABLE {qualified(db, 'events_flat')} ({events.schema.toDDL()}) USING parquet")
    expect_refusal(lambda: save(reload, db, "events_flat", mode="overwrite_partitions"), ValueError)
    return _columns(read_table(spark, db, "events"), events.columns)


def compact_appended_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append events in four deliveries, merge the small files they leave, and report rows and files per partition."""
    events = read_source(spark, source_dir, "events")
    db = _new_database(spark, "compact_appended_events")
    for delivery in range(4):
        save(events.where(F.pmod("event_id", F.lit(4)) == delivery), db, "events", mode="append", partition_cols=["event_type"])

    def counted(suffix: str) -> DataFrame:
        return table_files(spark, db, "events").groupBy("event_type").agg(
            F.sum("n_rows").alias(f"rows_{suffix}"), F.count(F.lit(1)).alias(f"files_{suffix}")
        )

    save(counted("before"), db, "files_before")
    compact_table(spark, db, "events")
    before, after = read_table(spark, db, "files_before"), counted("after").withColumnRenamed("event_type", "type_after")
    return before.join(after, F.col("event_type").eqNullSafe(F.col("type_after")), "full").select(
        F.coalesce("event_type", "type_after").alias("event_type"), "rows_before", "rows_after", "files_before", "files_after"
    )


CLICKS_THEN_VIEWS_SQL = """
SELECT * FROM events WHERE event_type = 'click'
UNION ALL
SELECT * FROM events WHERE event_type IN ('click', 'view')
"""


def append_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append clicks and views to a click-only partitioned table; the view partition is added."""
    events = read_source(spark, source_dir, "events")
    db = _new_database(spark, "append_partitioned")
    save(events.where(F.col("event_type") == "click"), db, "events", partition_cols=["event_type"])
    more = events.where(F.col("event_type").isin("click", "view"))
    save(more, db, "events", mode="append")
    return _columns(read_table(spark, db, "events"), events.columns)


TWO_FILE_ORDERS_SQL = "SELECT count(*) AS n_rows, CAST(2 AS BIGINT) AS n_files FROM orders"


def bounded_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save eight input partitions as two files; count rows and distinct files read back."""
    orders = read_source(spark, source_dir, "orders").repartition(8)
    db = _new_database(spark, "bounded_files")
    for bad in (0, -1):
        expect_refusal(lambda n=bad: save(orders, db, "orders", num_files=n), ValueError)
    expect_refusal(lambda: save(orders, db, "orders", bound_files=True), ValueError)
    if table_exists(spark, db, "orders"):
        raise AssertionError("a refused save wrote a table")
    save(orders, db, "orders", num_files=2)
    files = read_table(spark, db, "orders").select(F.input_file_name().alias("file"))
    return files.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file").cast("bigint").alias("n_files"),
    )


# ---------------------------------------------------------------------------
# Write contracts


SUPPLIER_SQL = "SELECT * FROM supplier"


def schema_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """An overwrite missing a column is refused, naming it, and the table is unchanged."""
    supplier = read_source(spark, source_dir, "supplier")
    db = _new_database(spark, "schema_contract")
    save(supplier, db, "supplier")
    error = expect_refusal(lambda: save(supplier.drop("s_acctbal"), db, "supplier"), SchemaMismatch)
    if "s_acctbal" not in error.fields:
        raise AssertionError(f"the refusal does not name s_acctbal: {error}")
    return read_table(spark, db, "supplier")


REGION_SQL = "SELECT * FROM region"


def database_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """A save into a missing database is refused without creating it; it succeeds once created."""
    region = read_source(spark, source_dir, "region")
    name = unique_name("database_contract")
    expect_refusal(lambda: save(region, name, "region"), ValueError)
    if database_exists(spark, name):
        raise AssertionError("a refused save created the database")
    create_database(spark, name, location=f"{storage_root(spark)}/{name}.db")
    save(region, name, "region")
    return read_table(spark, name, "region")


ORDERS_SQL = "SELECT * FROM orders"


def partition_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """An overwrite naming another partition column is refused; omitting it means 'as stored'."""
    orders = read_source(spark, source_dir, "orders")
    db = _new_database(spark, "partition_contract")
    save(orders, db, "orders", partition_cols=["o_orderstatus"])
    expect_refusal(
        lambda: save(orders, db, "orders", partition_cols=["o_orderpriority"]), PartitionMismatch
    )
    save(orders, db, "orders")
    return _columns(read_table(spark, db, "orders"), orders.columns)


# ---------------------------------------------------------------------------
# Declared transformations


ORDER_TARGETS_SQL = """
SELECT o_orderkey, CASE WHEN o_orderstatus = 'F' THEN 'finished' ELSE 'other' END AS target FROM orders
"""


def multi_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """One transformation writes finished and other orders to two tables."""
    orders = read_source(spark, source_dir, "orders")
    db = _new_database(spark, "multi_output")
    save(orders, db, "orders")

    @transformation(
        orders=Input(db, "orders"), finished=Output(db, "finished_orders"), other=Output(db, "other_orders")
    )
    def split_orders(orders: Input, finished: Output, other: Output) -> None:
        rows = orders.read(spark=spark)
        is_finished = F.coalesce(F.col("o_orderstatus") == "F", F.lit(False))
        finished.write(rows.where(is_finished))
        other.write(rows.where(~is_finished))

    split_orders()
    finished = read_table(spark, db, "finished_orders").select("o_orderkey", F.lit("finished").alias("target"))
    other = read_table(spark, db, "other_orders").select("o_orderkey", F.lit("other").alias("target"))
    return finished.unionByName(other)


CUSTOMERS_PER_ORDER_COUNT_SQL = """
SELECT n_orders, count(*) AS n_customers
FROM (SELECT count(*) AS n_orders FROM orders GROUP BY o_custkey) t
GROUP BY 1
"""


def chained_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer, then customers per order count, chained through a table."""
    orders = read_source(spark, source_dir, "orders")
    db = _new_database(spark, "chained_stages")
    save(orders, db, "orders")
    per_customer = Output(db, "orders_per_customer")
    histogram = Output(db, "customers_per_count")

    @transformation(orders=Input(db, "orders"), out=per_customer)
    def count_orders(orders: Input, out: Output) -> None:
        rows = orders.read(spark=spark)
        out.write(rows.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders")))

    @transformation(counts=per_customer.as_input(), out=histogram)
    def count_customers(counts: Input, out: Output) -> None:
        rows = counts.read(spark=spark)
        out.write(rows.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_customers")))

    count_orders()
    count_customers()
    return histogram.as_input().read(spark=spark)


def _segment_revenue_stages(spark: SparkSession, source_dir: str, db: str, stop_after_staging: bool) -> Output:
    customer = read_source(spark, source_dir, "customer")
    orders = read_source(spark, source_dir, "orders")
    save(customer, db, "customer")
    save(orders, db, "orders", partition_cols=["o_orderstatus"])
    if stop_after_staging:
        raise InterruptedError("run stopped after staging")
    result = Output(db, "segment_revenue")

    @transformation(orders=Input(db, "orders"), customers=Input(db, "customer"), out=result)
    def revenue_by_segment(orders: Input, customers: Input, out: Output) -> None:
        kept = orders.read(predicate=LARGE_FINISHED, spark=spark)
        joined = kept.join(customers.read(spark=spark), F.col("o_custkey") == F.col("c_custkey"))
        summary = joined.groupBy(
            "c_mktsegment", F.year("o_orderdate").cast("bigint").alias("order_year")
        ).agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("double").alias("revenue"),
        )
        out.write(summary, partition_cols=["order_year"])

    revenue_by_segment()
    return result


SEGMENT_REVENUE_COLUMNS = ["c_mktsegment", "order_year", "n_orders", "revenue"]


SEGMENT_REVENUE_SQL = """
SELECT c_mktsegment, CAST(year(o_orderdate) AS BIGINT) AS order_year, count(*) AS n_orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderstatus = 'F' AND o_totalprice > 100000
GROUP BY 1, 2
"""


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and count of large finished orders per market segment and order year.

    Customers and status-partitioned orders are staged as managed tables, the
    orders are read through a pushed-down predicate, and the result is written
    partitioned by year and read back.
    """
    db = _new_database(spark, "segment_revenue")
    result = _segment_revenue_stages(spark, source_dir, db, stop_after_staging=False)
    return _columns(result.as_input().read(spark=spark), SEGMENT_REVENUE_COLUMNS)


def restart_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run stopped after staging, then a clean rerun in the same database.

    Staged tables are overwritten, not appended, so the rerun leaves the same
    tables as one clean run.
    """
    db = _new_database(spark, "restart_segment_revenue")
    expect_refusal(lambda: _segment_revenue_stages(spark, source_dir, db, True), InterruptedError)
    result = _segment_revenue_stages(spark, source_dir, db, stop_after_staging=False)
    return _columns(result.as_input().read(spark=spark), SEGMENT_REVENUE_COLUMNS)


# ---------------------------------------------------------------------------
# Databases and tables


REGION_WITH_DESCRIPTION_SQL = "SELECT *, 'second' AS description FROM region"


def upsert_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a database twice, the second time with a description; tables are kept."""
    region = read_source(spark, source_dir, "region")
    db = _new_database(spark, "upsert_database")
    save(region, db, "region")
    create_database(spark, db, description="second")
    info = database_info(spark, db)
    return read_table(spark, db, "region").withColumn("description", F.lit(info.description))


def _flags(spark: SparkSession, names: list[str], values: list[bool]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.BooleanType(), False) for n in names])
    return spark.createDataFrame([tuple(values)], schema)


LOOKUP_FLAGS_SQL = "SELECT false AS before_create, true AS after_create"


def database_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a database exists before and after creating it."""
    region = read_source(spark, source_dir, "region")
    name = unique_name("database_lookup")
    before = database_exists(spark, name)
    create_database(spark, name, location=f"{storage_root(spark)}/{name}.db")
    save(region, name, "region")
    after = database_exists(spark, name)
    return _flags(spark, ["before_create", "after_create"], [before, after])


DROP_FLAGS_SQL = "SELECT true AS after_refusal, false AS after_drop"


def drop_database_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A drop is refused while a table remains; after dropping the table it succeeds."""
    region = read_source(spark, source_dir, "region")
    db = _new_database(spark, "drop_database")
    save(region, db, "region")
    expect_refusal(lambda: drop_database(spark, db), Exception)
    after_refusal = database_exists(spark, db) and table_exists(spark, db, "region")
    drop_table(spark, db, "region")
    drop_database(spark, db)
    drop_database(spark, db)
    return _flags(spark, ["after_refusal", "after_drop"], [after_refusal, database_exists(spark, db)])


EXISTS_FLAGS_SQL = "SELECT false AS before_write, true AS after_write"


def table_exists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a table exists before and after its first write."""
    region = read_source(spark, source_dir, "region")
    db = _new_database(spark, "table_exists")
    before = table_exists(spark, db, "region")
    save(region, db, "region")
    return _flags(spark, ["before_write", "after_write"], [before, table_exists(spark, db, "region")])


NATION_COLUMNS_SQL = """
SELECT * FROM (VALUES ('n_nationkey', 'int', false), ('n_name', 'string', false), ('n_regionkey', 'int', true))
    t(column_name, data_type, is_partition)
"""


def describe_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of ``nation`` partitioned by region key, with type names and partition flags."""
    nation = read_source(spark, source_dir, "nation")
    db = _new_database(spark, "describe_table")
    save(nation, db, "nation", partition_cols=["n_regionkey"])
    return describe_table(spark, db, "nation")


def drop_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop a table with its data and reuse the name for another schema."""
    nation = read_source(spark, source_dir, "nation")
    region = read_source(spark, source_dir, "region")
    db = _new_database(spark, "drop_table")
    save(nation, db, "shared_name")
    drop_table(spark, db, "shared_name")
    expect_refusal(lambda: drop_table(spark, db, "shared_name"), Exception)
    save(region, db, "shared_name")
    return read_table(spark, db, "shared_name")


def _uri_text(uri):
    """Local-file URIs in one spelling: ``file:/x`` and ``file:///x`` name the same file."""
    return F.regexp_replace(uri, "^file:/+", "file:///")


CUSTOMER_COUNT_SQL = "SELECT count(*) AS n_rows FROM customer"


def located_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """A database in its own new directory under a chosen root; count rows whose file lies there."""
    customer = read_source(spark, source_dir, "customer")
    root = storage_root(spark) + "/located"
    db = create_located_database(spark, "located_database", root=root)
    save(customer, db, "customer")
    location = _uri_text(F.lit(database_info(spark, db).location.rstrip("/") + "/"))
    return (
        read_table(spark, db, "customer")
        .select(_uri_text(F.input_file_name()).alias("file"))
        .where(F.col("file").startswith(location))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


PURCHASES_PER_USER_SQL = "SELECT user_id, count(*) AS n_purchases FROM events WHERE event_type = 'purchase' GROUP BY 1"


def scratch_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage purchases in a scratch database, publish counts per user, drop the scratch."""
    events = read_source(spark, source_dir, "events")
    published = _new_database(spark, "scratch_tables")
    with scratch_database(spark, "scratch") as scratch:
        save(events.where(F.col("event_type") == "purchase"), scratch, "purchases")
        staged = read_table(spark, scratch, "purchases")
        counts = staged.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"))
        save(counts, published, "purchases_per_user")
    if database_exists(spark, scratch):
        raise AssertionError("the scratch database survived the job")
    return read_table(spark, published, "purchases_per_user")


SUPPLIERS_PER_REGION_SQL = """
SELECT r_regionkey, r_name, count(*) AS n_suppliers
FROM supplier JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


def suppliers_per_region_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers joined to nations in scratch, then to regions, counted and published."""
    supplier = read_source(spark, source_dir, "supplier")
    nation = read_source(spark, source_dir, "nation")
    region = read_source(spark, source_dir, "region")
    published = _new_database(spark, "suppliers_per_region")
    with scratch_database(spark, "scratch") as scratch:
        save(supplier.join(nation, F.col("s_nationkey") == F.col("n_nationkey")), scratch, "supplier_nation")
        staged = read_table(spark, scratch, "supplier_nation")
        counts = (
            staged.join(region, F.col("n_regionkey") == F.col("r_regionkey"))
            .groupBy("r_regionkey", "r_name")
            .agg(F.count(F.lit(1)).alias("n_suppliers"))
        )
        save(counts, published, "suppliers_per_region")
    if database_exists(spark, scratch):
        raise AssertionError("the scratch database survived the job")
    return read_table(spark, published, "suppliers_per_region")


def overwrite_failure_safety(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a table holds after an overwrite whose job fails midway.

    A full overwrite (orders, unpartitioned), the same overwrite staged
    through a scratch table, and a partition-only overwrite (events by type)
    are each started with rows that make the job fail on the largest key.
    Spark clears the target of a plain full overwrite before its job runs, so
    the table is left empty; the staged overwrite fails while writing its
    scratch copy and a partition-only overwrite writes to a staging area
    first, so both leave the table intact.
    """
    orders = read_source(spark, source_dir, "orders")
    events = read_source(spark, source_dir, "events")
    db = _new_database(spark, "overwrite_failure")
    save(orders, db, "orders")
    save(events, db, "events", partition_cols=["event_type"])

    def failing(df: DataFrame, key: str) -> DataFrame:
        top = df.agg(F.max(key)).scalar()
        return df.withColumn(
            key, F.when(F.col(key) == top, F.raise_error(F.lit("job failed midway"))).otherwise(F.col(key))
        )

    rows = []
    for scenario, table, key, mode, staged, source in (
        ("full_overwrite", "orders", "o_orderkey", "overwrite", False, orders),
        ("staged_full_overwrite", "orders_staged", "o_orderkey", "overwrite", True, orders),
        ("partition_overwrite", "events", "event_id", "overwrite_partitions", False, events),
    ):
        if not table_exists(spark, db, table):
            save(source, db, table)
        before = read_table(spark, db, table).count()
        expect_refusal(lambda: save(failing(source, key), db, table, mode=mode, staged=staged), Exception)
        after = read_table(spark, db, table).count()
        rows.append((scenario, mode, before, after, before == after))
    schema = "scenario string, mode string, rows_before bigint, rows_after bigint, unchanged boolean"
    return spark.createDataFrame(rows, schema)
