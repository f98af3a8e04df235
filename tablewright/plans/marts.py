"""Wide and summarised tables that reports read: order lines with all they refer to, and account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.catalog import create_located_database
from tablewright.operators.writer import save
from tablewright.sources.reader import read_source, read_table

ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, CAST(year(l_shipdate) AS INT) AS ship_year, o_orderdate AS order_date,
       c_name AS customer_name, c_mktsegment AS market_segment, cn.n_name AS customer_nation,
       s_name AS supplier_name, sn.n_name AS supplier_nation, p_brand AS part_brand, l_extendedprice * (1 - l_discount) AS revenue
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation cn ON cn.n_nationkey = c_nationkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation sn ON sn.n_nationkey = s_nationkey
LEFT JOIN part ON p_partkey = l_partkey
"""


def order_line_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Every line item with its order, customer, supplier, part and nations, saved partitioned by ship year.

    A key that is null or unknown leaves its columns null; no line is lost or
    doubled. Orders meet their customers before the lines meet the orders, so
    the largest table is shuffled once for both.
    """
    lines, orders, customer, supplier, part, nation = (
        read_source(spark, folder, t) for t in ("lineitem", "orders", "customer", "supplier", "part", "nation")
    )
    nation = nation.dropDuplicates(["n_nationkey"])

    def with_nation(rows: DataFrame, key: str, name: str) -> DataFrame:
        names = nation.select(F.col("n_nationkey").alias(key), F.col("n_name").alias(name))
        return rows.join(names, key, "left").drop(key)

    customers = with_nation(
        customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_name").alias("customer_name"),
                        F.col("c_mktsegment").alias("market_segment"), "c_nationkey"),
        "c_nationkey", "customer_nation",
    )
    suppliers = with_nation(
        supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_name").alias("supplier_name"), "s_nationkey"),
        "s_nationkey", "supplier_nation",
    )
    ordered = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_orderdate").alias("order_date"), "o_custkey")
    wide = (
        lines.join(ordered.join(customers, "o_custkey", "left"), "l_orderkey", "left")
        .join(suppliers, "l_suppkey", "left")
        .join(part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("part_brand")), "l_partkey", "left")
        .select(
            "l_orderkey", "l_linenumber", "l_quantity", F.year("l_shipdate").alias("ship_year"), "order_date", "customer_name",
            "market_segment", "customer_nation", "supplier_name", "supplier_nation", "part_brand",
            (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
        )
    )
    db = create_located_database(spark, "order_lines")
    save(wide, db, "order_lines", partition_cols=["ship_year"], rebalance=True)
    return read_table(spark, db, "order_lines").select(*wide.columns)


STATEMENTS_SQL = """
WITH months AS (
    SELECT upper(trim(entity_key)) AS account, upper(trim(currency)) AS currency, CAST(date_trunc('month', business_date) AS DATE) AS month,
           count(*) AS n_rows, coalesce(sum(amount), 0) AS turnover
    FROM (SELECT DISTINCT ON (request_id, row_seq) * FROM landed_rows)
    GROUP BY ALL
), closed AS (
    SELECT *, sum(turnover) OVER (PARTITION BY account, currency ORDER BY month) AS closing FROM months
)
SELECT account, currency, month, n_rows, CAST(closing - turnover AS DECIMAL(28, 2)) AS opening,
       CAST(turnover AS DECIMAL(28, 2)) AS turnover, CAST(closing AS DECIMAL(28, 2)) AS closing
FROM closed
"""


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, currency and month with rows: opening balance, turnover and closing balance, saved by month.

    Landing rows equal in request and sequence number count once. Balances add
    up monthly totals, so even an account with most of the rows has only as many
    values to put in order as it has months.
    """
    rows = read_source(spark, folder, "landed_rows").dropDuplicates(["request_id", "row_seq"])
    months = rows.groupBy(
        F.upper(F.trim("entity_key")).alias("account"),
        F.upper(F.trim("currency")).alias("currency"),
        F.trunc("business_date", "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("turnover"))
    until = Window.partitionBy("account", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    statements = months.withColumn("closing", F.sum("turnover").over(until).cast("decimal(28,2)")).select(
        "account", "currency", "month", "n_rows",
        (F.col("closing") - F.col("turnover")).cast("decimal(28,2)").alias("opening"), "turnover", "closing",
    )
    db = create_located_database(spark, "statements")
    save(statements, db, "statements", partition_cols=["month"], rebalance=True)
    return read_table(spark, db, "statements").select(*statements.columns)
