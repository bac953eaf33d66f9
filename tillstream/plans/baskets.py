"""Market basket analysis queries, treating each invoice as a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.retail.baskets import Baskets
from tillstream.sources.tables import read_retail_lines

_MEMBERS_SQL = """members AS (
    SELECT DISTINCT invoice_no, stock_code FROM retail_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0)"""
_BASKET_COUNT_SQL = "(SELECT count(DISTINCT invoice_no) FROM members)"

PRODUCT_PAIRS_SQL = f"""
    WITH {_MEMBERS_SQL},
    counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM members)
    SELECT *, pair_baskets * {_BASKET_COUNT_SQL} / (baskets_a * baskets_b) AS lift FROM (
        SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_baskets,
               a.baskets AS baskets_a, b.baskets AS baskets_b
        FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
        GROUP BY ALL HAVING pair_baskets >= 3)"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three invoices, with their lift."""
    return Baskets.of(read_retail_lines(spark, data_dir)).pairs()


_ENOUGH_BASKETS_SQL = f"basket_count >= 5 AND basket_count * 500 >= {_BASKET_COUNT_SQL}"
FREQUENT_SETS_SQL = f"""
    WITH RECURSIVE {_MEMBERS_SQL},
    held AS (
        SELECT invoice_no, [stock_code] AS codes, count(*) OVER (PARTITION BY stock_code) AS basket_count FROM members
        UNION ALL
        SELECT invoice_no, list_append(codes, stock_code), count(*) OVER (PARTITION BY codes, stock_code)
        FROM held JOIN members USING (invoice_no) WHERE stock_code > codes[-1] AND {_ENOUGH_BASKETS_SQL})
    SELECT DISTINCT codes AS stock_codes, len(codes)::INT AS set_size, basket_count
    FROM held WHERE len(codes) > 1 AND {_ENOUGH_BASKETS_SQL}"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products that occur in at least five invoices with support >= 0.2%."""
    return Baskets.of(read_retail_lines(spark, data_dir)).frequent_sets()


PRODUCT_FAMILIES_SQL = f"""
    WITH RECURSIVE {_MEMBERS_SQL},
    links AS (
        SELECT unnest([code_a, code_b]) AS stock_code, unnest([code_b, code_a]) AS neighbour
        FROM ({PRODUCT_PAIRS_SQL}) WHERE pair_baskets * 10 >= baskets_a + baskets_b - pair_baskets),
    reached AS (
        SELECT stock_code, stock_code AS origin FROM members
        UNION SELECT neighbour, origin FROM reached JOIN links USING (stock_code) WHERE origin < neighbour)
    SELECT stock_code, min(origin) AS family_code, count(*) OVER (PARTITION BY min(origin)) AS family_size
    FROM reached GROUP BY stock_code"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph."""
    return Baskets.of(read_retail_lines(spark, data_dir)).families()
