"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postmarket.llm.stored import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    Every round a node takes the smallest label of its neighbours, tells it to the node
    that named its old label, and then follows its label's own label, so distances shrink
    by a factor each round. Labels are written once a round; a node with very many links
    is only ever the key of a join that adaptive execution can split, or of a ``min`` that
    is combined before the shuffle. Self-links, repeated links and nulls add nothing.
    """
    forth = links.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a != b")
    arcs = stored(forth.union(forth.select("b", "a")).distinct(), "component-links")
    labels = stored(arcs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "component-labels")
    while True:
        heard = (arcs.join(labels, arcs["b"] == labels["node"])
                 .groupBy("a").agg(F.min("component").alias("heard")))
        news = stored(labels.join(heard, labels["node"] == heard["a"]).select("node", "component", "heard"),
                      "component-news")
        smaller = news.filter("heard < component")
        if smaller.isEmpty():
            return labels
        told = stored(news.select("node", F.least("component", "heard").alias("component"))
                      .union(smaller.select("component", "heard"))
                      .groupBy("node").agg(F.min("component").alias("component")), "component-told")
        step = told.select(F.col("node").alias("at"), F.col("component").alias("next"))
        labels = stored(told.join(step, told["component"] == step["at"])
                        .select("node", F.col("next").alias("component")), "component-labels")
