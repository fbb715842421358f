"""PageRank on a co-occurrence graph, where two items are adjacent if they share a basket.

A basket of k items implies k^2 arcs, which are materialized only for small k. Items in large
baskets are grouped into equivalence classes by the exact set of large baskets containing them.
Each class has a home basket (its basket with the most classes) and receives the rank of all items
in that basket as a single sum. Only links not covered by the home basket are stored explicitly.
The resulting ranks are exactly those of the full graph.

The largest basket therefore needs no explicit pairs. A smaller basket needs, for each of its
classes with a different home basket, one link per class it contains that is not in that home.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwise.functions.numbers import total
from arcwise.operators.graph import (
    ENDPOINT_COLUMNS,
    add_reverse_arcs,
    degrees,
    join_endpoints,
)
from arcwise.operators.joins import lookup_join, tiled_join
from arcwise.operators.messages import CachedArcs, Message, Sender
from arcwise.operators.pagerank import Ranking, RankSettings, rank_until_halted
from arcwise.storage.scratch import (
    materialize_with_count,
    release,
    scratch_scope,
    materialize,
)

# Maximum rows in a basket whose edges are materialized. Also caps the size of collected arrays.
MAX_SMALL_BASKET_SIZE = 256


def pagerank_baskets(
    line_items: DataFrame,
    item_count: int,
    settings: RankSettings,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> Ranking:
    """Rank the items in `line_items` (`basket`, `item`), matching `pagerank_pregel` on their graph.

    Items that share multiple baskets get a single edge. `item_count` is the graph's vertex count.
    """
    basket_items = line_items.select("basket", "item").dropna()
    large_baskets = (
        basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > max_small_basket_size)
        .select("basket")
    )
    large_basket_count = large_baskets.count()
    if large_basket_count == 0:
        edges = materialize(_cooccurrence_edges(basket_items))
        item_degrees = degrees(edges)
        arcs = CachedArcs(add_reverse_arcs(edges))
    else:
        large_basket_items, small_basket_items = (
            lookup_join(
                basket_items,
                large_baskets,
                ["basket"],
                how,
                table_rows=large_basket_count,
            )
            for how in ("semi", "anti")
        )
        classes = _ItemClasses.of(large_basket_items, max_small_basket_size)
        edges = materialize(classes.uncovered(_cooccurrence_edges(small_basket_items)))
        large_basket_degrees = classes.neighbor_sums(
            classes.members.select("id", F.lit(1).alias("value"))
        )
        item_degrees = (
            degrees(edges)
            .union(large_basket_degrees)
            .groupBy("id")
            .agg(total("degree"))
        )
        item_degrees = item_degrees.filter(F.col("degree") > 0)
        arcs = _HybridAggregator(add_reverse_arcs(edges), classes)
    with arcs:
        return rank_until_halted(
            item_degrees.toDF("id", "out_degree"), arcs, item_count, settings
        )


def _cooccurrence_edges(basket_items: DataFrame) -> DataFrame:
    """Return distinct co-occurrence edges with `src` < `dst`. All baskets must be small."""
    return (
        basket_items.groupBy("basket")
        .agg(F.collect_set("item").alias("items"))
        .select(F.explode("items").alias("src"), "items")
        .select("src", F.explode("items").alias("dst"))
        .filter(F.col("src") < F.col("dst"))
        .distinct()
    )


@dataclass
class _ItemClasses:
    """Compact representation of the edges implied by large baskets.

    `members` maps each of `size` items (`id`) to its `class` and that class's `home` basket.
    `present` lists the classes in each `basket`. `links` connects a class (`src`) to each class
    (`dst`) that shares a basket with it and whose home basket does not contain it.
    """

    members: DataFrame
    present: DataFrame
    links: DataFrame
    size: int
    _last_sums: DataFrame | None = None

    @classmethod
    def of(cls, basket_items: DataFrame, max_baskets: int) -> _ItemClasses:
        """Group items by basket set. Items in over `max_baskets` baskets get singleton classes."""
        with scratch_scope() as keep:
            basket_items = materialize(basket_items.distinct())
            basket_counts = basket_items.groupBy("item").count()
            frequent_items = basket_counts.filter(F.col("count") > max_baskets).select(
                "item"
            )
            signatures = (
                lookup_join(basket_items, frequent_items, ["item"], "anti")
                .groupBy("item")
                .agg(
                    F.sort_array(F.collect_list("basket"))
                    .cast("string")
                    .alias("baskets")
                )
            )
            class_ids = signatures.groupBy("baskets").agg(F.min("item").alias("class"))
            item_classes = lookup_join(signatures, class_ids, ["baskets"]).select(
                "item", "class"
            )
            item_classes, item_count = materialize_with_count(
                item_classes.union(frequent_items.select("item", "item"))
            )

            basket_classes = lookup_join(
                basket_items, item_classes, ["item"], table_rows=item_count
            )
            basket_classes, row_count = materialize_with_count(
                basket_classes.select("basket", "class").distinct()
            )
            class_counts = basket_classes.groupBy("basket").count()
            with_class_counts = lookup_join(
                basket_classes, class_counts, ["basket"], table_rows=row_count
            )
            home_expr = F.max(F.struct("count", "basket"))["basket"].alias("home")
            home_baskets = materialize(
                with_class_counts.groupBy("class").agg(home_expr)
            )
            members = lookup_join(
                item_classes, home_baskets, ["class"], table_rows=item_count
            )
            members = materialize(members.selectExpr("item AS id", "class", "home"))
            links = materialize(
                _cross_basket_links(basket_classes, row_count, home_baskets)
            )
            return cls(keep(members), keep(basket_classes), keep(links), item_count)

    def uncovered(self, edges: DataFrame) -> DataFrame:
        """Drop edges already implied by a large basket."""
        edges = join_endpoints(edges, self.members, self.size, "left")
        home_classes = self.present.toDF("dst_home", "src_class")
        for covered in (home_classes, self.links.toDF("src_class", "dst_class")):
            edges = lookup_join(edges, covered, covered.columns, "anti")
        return edges.select(*ENDPOINT_COLUMNS)

    def neighbor_sums(self, values: DataFrame) -> DataFrame:
        """Given each member's `id` and `value`, return the `sum` of its neighbors' values.

        The result is only valid until the next call.
        """
        member_values = self.members.join(values, "id")
        class_sums = member_values.groupBy("class", "home").agg(
            F.sum("value").alias("sent")
        )

        def sum_by(pairs: DataFrame, key: str) -> DataFrame:
            joined = lookup_join(
                pairs, class_sums.drop("home"), ["class"], table_rows=self.size
            )
            return joined.groupBy(key).agg(F.sum("sent").alias("received"))

        basket_sums = sum_by(self.present.toDF("home", "class"), "home")
        home_sums = lookup_join(
            class_sums, basket_sums, ["home"], table_rows=self.present.count()
        )
        link_sums = sum_by(self.links.toDF("class", "dst"), "dst")
        contributions = home_sums.select("class", "received").union(link_sums)
        received = materialize(contributions.groupBy("class").agg(total("received")))
        if self._last_sums is not None:
            release(self._last_sums)
        self._last_sums = received
        sums = lookup_join(member_values, received, ["class"], table_rows=self.size)
        return sums.select("id", (F.col("received") - F.col("value")).alias("sum"))


def _cross_basket_links(
    basket_classes: DataFrame, row_count: int, home_baskets: DataFrame
) -> DataFrame:
    """Link each class to the co-occurring classes that are missing from its home basket.

    The missing classes are computed once per (`basket`, `home`) pair rather than once per class.
    """
    non_home_classes = lookup_join(
        basket_classes, home_baskets, ["class"], table_rows=row_count
    ).filter("home != basket")
    non_home_classes = materialize(
        non_home_classes.selectExpr("basket", "home", "class AS dst")
    )
    candidates = tiled_join(
        non_home_classes.drop("dst").distinct(),
        basket_classes.toDF("basket", "src"),
        ["basket"],
    )
    home_classes = basket_classes.toDF("home", "src")
    missing_classes = lookup_join(
        candidates, home_classes, home_classes.columns, "anti", table_rows=row_count
    )
    return (
        tiled_join(non_home_classes, materialize(missing_classes), ["basket", "home"])
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )


class _HybridAggregator(CachedArcs):
    """Sums a single message over both explicit arcs and the edges implied by item classes."""

    def __init__(self, edges: DataFrame, classes: _ItemClasses):
        super().__init__(edges)
        self._classes = classes

    def placed(
        self, messages: Mapping[str, Message], vertices: DataFrame, vertex_count: int
    ) -> DataFrame:
        return vertices

    def sender(
        self, messages: Mapping[str, Message], vertices: DataFrame, vertex_count: int
    ) -> Sender:
        send_along_arcs = super().sender(messages, vertices, vertex_count)
        ((name, message),) = messages.items()

        def send(senders: DataFrame, at_most: int | None = None) -> DataFrame:
            values = senders.select("id", message.value.alias("value"))
            contributions = send_along_arcs(senders, at_most).union(
                self._classes.neighbor_sums(values)
            )
            return contributions.groupBy("id").agg(total(name))

        return send
