"""Connected components of organizations linked through shared studies.

The graph algorithm is the alternating large-star / small-star method of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Every round is a few grouped minimums and joins on an edge DataFrame, and the
number of rounds grows with the logarithm of the component size rather than
its diameter.  Each round's edges are checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round only.

Studies link organizations without emitting every pair of a study's
organizations: each study links all its organizations to its smallest one,
a star with the same connectivity as the full clique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.session import ensure_checkpoint_dir
from trialspark.tables import KEY


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``, without loops or repeats."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return _orient(join_hot_keys(larger, smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = join_hot_keys(edges, smallest, "hi")
    to_min = joined.select(F.col("lo").alias("a"), F.col("m").alias("b"))
    self_to_min = smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _orient(to_min.unionByName(self_to_min))


def _same_edges(left: DataFrame, right: DataFrame) -> bool:
    """Whether two distinct edge sets are equal, decided in one Spark job: an
    edge in both sets sums to 3, an edge in one set only to 1 or 2."""
    sides = left.withColumn("side", F.lit(1)).unionByName(right.withColumn("side", F.lit(2)))
    unmatched = sides.groupBy("hi", "lo").agg(F.sum("side").alias("sides")).where(F.col("sides") != 3)
    return unmatched.isEmpty()


def linked_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex that ``edges`` (columns ``a`` and ``b``, undirected)
    link to a smaller one; ``component`` is the smallest vertex reachable.

    Rounds go on until the edges no longer change.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _orient(edges).checkpoint()
    while True:
        stepped = _small_star(_large_star(current)).checkpoint()
        if _same_edges(stepped, current):
            return stepped.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        current = stepped


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has one column ``id``; ``edges`` has columns ``a`` and ``b``
    (undirected).  Returns ``(id, component)``.
    """
    linked = linked_components(edges)
    alone = vertices.select("id").distinct().join(linked.select("id"), "id", "left_anti")
    return linked.unionByName(alone.select("id", F.col("id").alias("component")))


def collaboration_graph(studies: DataFrame, collaborators: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Organizations and the links between them.

    Nodes: non-null lead sponsors of curated studies and non-null staged
    collaborators.  A study links its lead sponsor and all its collaborators;
    each study contributes star edges to its smallest organization.
    """
    sponsors = studies.select(KEY, F.col("lead_sponsor_agency").alias("org"))
    partners = collaborators.select(KEY, F.col("collaborator_agency").alias("org"))
    vertices = sponsors.select("org").unionByName(partners.select("org")).where(F.col("org").isNotNull())
    vertices = vertices.distinct().select(F.col("org").alias("id"))
    members = (
        sponsors.unionByName(partners)
        .where(F.col(KEY).isNotNull() & F.col("org").isNotNull())
        .distinct()
    )
    hub = members.groupBy(KEY).agg(F.min("org").alias("hub"))
    edges = join_hot_keys(members, hub, KEY).select(F.col("org").alias("a"), F.col("hub").alias("b"))
    return vertices, edges


def collaborator_components(studies: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Each organization with the smallest name in its collaboration network and
    the network's size."""
    vertices, edges = collaboration_graph(studies, collaborators)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_hot_keys(labels, sizes, "component").select(
        F.col("id").alias("organization"), "component", "component_size"
    )
