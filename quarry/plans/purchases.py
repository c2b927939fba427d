"""Jobs over purchase lines (``purchase_records``): exact spend per customer.

Amounts are currency values stored as doubles.  Each is taken as its
nearest two-decimal value and summed as DECIMAL(18,2), so totals are exact
and identical however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position
from quarry.operators.recommend import bought_together
from quarry.operators.tabular import exact_total
from quarry.session import fresh_folder
from quarry.sources.sinks import write_report
from quarry.sources.tables import read_table

TABLE = "purchase_records"


def customer_total_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total spend per customer; all-NULL amounts give a NULL total."""
    purchases = read_table(spark, folder, TABLE)
    return exact_total(purchases, "customer_id", "amount")


CUSTOMER_TOTAL_SPEND_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM purchase_records GROUP BY customer_id
"""


def customer_spend_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Customers from smallest to largest total; NULL totals last."""
    totals = customer_total_spend(spark, folder)
    return with_position(totals, [F.asc_nulls_last("total"), F.asc("customer_id")])


CUSTOMER_SPEND_ASCENDING_SQL = f"""
WITH t AS ({CUSTOMER_TOTAL_SPEND_SQL})
SELECT customer_id, total,
       CAST(row_number() OVER (ORDER BY total ASC NULLS LAST, customer_id) AS INTEGER) AS position
FROM t
"""


def customer_spend_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Customers from largest to smallest total; NULL totals last."""
    totals = customer_total_spend(spark, folder)
    return with_position(totals, [F.desc_nulls_last("total"), F.asc("customer_id")])


CUSTOMER_SPEND_DESCENDING_SQL = f"""
WITH t AS ({CUSTOMER_TOTAL_SPEND_SQL})
SELECT customer_id, total,
       CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id) AS INTEGER) AS position
FROM t
"""


def customer_spend_report(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Text report 'userID <id> has spent <total> dollars', smallest first.

    The lines are written as a text report in position order under
    ``out_dir`` (a fresh folder under the checkpoint folder by default), and
    the written report is what the job returns.
    """
    totals = customer_total_spend(spark, folder).filter(F.col("total").isNotNull())
    ranked = with_position(totals, [F.asc("total"), F.asc("customer_id")])
    report = ranked.select(
        "position",
        F.concat(F.lit("userID "), F.col("customer_id").cast("string"),
                 F.lit(" has spent "), F.col("total").cast("decimal(23,5)").cast("string"),
                 F.lit(" dollars")).alias("line"))
    path = out_dir or fresh_folder(spark, "customer-spend-report")
    report.write.mode("errorifexists").parquet(path + "/rows")
    written = spark.read.parquet(path + "/rows")
    write_report(written, path + "/report")
    return written


CUSTOMER_SPEND_REPORT_SQL = """
WITH t AS (
  SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
  FROM purchase_records GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total, customer_id) AS INTEGER) AS position,
       'userID ' || customer_id || ' has spent ' || printf('%.5f', total) || ' dollars' AS line
FROM t WHERE total IS NOT NULL
"""


def items_bought_together(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Rules 'who buys this item also buys that one', with their confidence and lift."""
    return bought_together(read_table(spark, folder, TABLE), min_share)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, item_id FROM purchase_records WHERE amount IS NULL OR amount >= 0),
n AS (SELECT count(DISTINCT customer_id) AS everyone FROM b),
i AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
p AS (SELECT x.item_id, y.item_id AS also_item_id, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id <> y.item_id GROUP BY 1, 2)
SELECT p.item_id, also_item_id, customers, customers / own.buyers AS confidence,
       customers / own.buyers / (other.buyers / everyone) AS lift
FROM p JOIN i own ON own.item_id = p.item_id JOIN i other ON other.item_id = also_item_id, n
WHERE customers / everyone >= 0.01 AND customers * everyone > own.buyers * other.buyers
"""
