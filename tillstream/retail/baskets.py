"""Market basket analysis. A basket is the set of products sold on one invoice."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size

from tillstream.operators.aggregates import count_by
from tillstream.operators.components import connected_components
from tillstream.operators.cooccurrence import frequent_pairs
from tillstream.operators.itemsets import frequent_itemsets
from tillstream.operators.joins import join_summary
from tillstream.sources.folders import materialize


@dataclass(frozen=True)
class Baskets:
    """Distinct ``(basket, item)`` rows from invoice lines, materialized once for reuse in later passes."""

    members: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Baskets:
        purchases = lines.where(
            (col("quantity") > 0)
            & col("invoice_no").isNotNull()
            & col("stock_code").isNotNull()
        )
        basket_items = purchases.select(
            col("invoice_no").alias("basket"), col("stock_code").alias("item")
        ).distinct()
        return cls(materialize(basket_items, "baskets"))

    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    def pairs(self, min_baskets: int = 3) -> DataFrame:
        """Return product pairs in at least ``min_baskets`` baskets, with their lift (observed / expected co-occurrence)."""
        lift = (
            col("shared").cast("double")
            * self.count()
            / (col("baskets_a").cast("double") * col("baskets_b"))
        )
        pairs = frequent_pairs(self.members, min_baskets).select("*", lift)
        return pairs.toDF(
            "code_a", "code_b", "pair_baskets", "baskets_a", "baskets_b", "lift"
        )

    def frequent_sets(
        self, min_baskets: int = 5, min_support: Fraction = Fraction(1, 500)
    ) -> DataFrame:
        """Return all itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
        itemsets = frequent_itemsets(
            self.members, max(min_baskets, ceil(self.count() * min_support))
        )
        return itemsets.select("items", size("items"), "baskets").toDF(
            "stock_codes", "set_size", "basket_count"
        )

    def families(
        self, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
    ) -> DataFrame:
        """Assign each product to a family: its connected component, identified by the smallest stock code.

        Two products share an edge if they co-occur in at least ``min_baskets`` baskets and the Jaccard
        similarity of their basket sets is at least ``min_jaccard``.
        """
        union_size = col("baskets_a") + col("baskets_b") - col("shared")
        is_similar = (
            col("shared") * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        edges = (
            frequent_pairs(self.members, min_baskets)
            .where(is_similar)
            .select("item_a", "item_b")
        )
        components = connected_components(edges).toDF("stock_code", "family_code")
        components_with_size = join_summary(
            components,
            count_by(components, ["family_code"], "family_size"),
            ["family_code"],
        )
        products = self.members.select(col("item").alias("stock_code")).distinct()
        return products.join(components_with_size, "stock_code", "left").select(
            "stock_code",
            coalesce("family_code", "stock_code").alias("family_code"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
