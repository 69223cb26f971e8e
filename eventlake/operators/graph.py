"""Connected components of the actor-repository graph, and the influence of its nodes.

Both run entirely as DataFrame joins and grouped aggregates over edges.  Names
are swapped for numbers once, at the start, because every round moves all
edges that are left between machines.  Each round's result is checkpointed to
the shared checkpoint folder, so lineage stays short and a lost executor only
costs the current round.

Components shrink the graph: every node joins its smallest neighbour, the
joined nodes become one, and only edges between different ones stay for the
next round.

A node with very many edges (a bot acting on thousands of repositories) is
one hot join key; adaptive execution splits that skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node in the node's component.

    ``nodes`` has a ``node`` column, ``edges`` has ``src`` and ``dst``, both
    among the nodes; edges are undirected.  Isolated nodes are their own
    component.  Every round joins at least one node to a smaller one, so the
    rounds always end; there is no round limit.
    """
    shared_dir(nodes.sparkSession)
    found = nodes.select("node", F.col("node").alias("component")).distinct()
    left = _between_different(edges, "src", "dst")
    while not left.isEmpty():
        joined = _roots(left.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
        low, high = (joined.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("low", "high"))
        left = _between_different(left.join(high, "high").join(low, "low", "left"),
                                  F.coalesce("low_root", "low"), "high_root")
        found = (found.join(joined.withColumnRenamed("node", "component"), "component", "left")
                 .select("node", F.coalesce("root", "component").alias("component"))
                 .checkpoint())
    return found


def _between_different(edges: DataFrame, one, other) -> DataFrame:
    """The distinct edges with two different ends, the smaller end first."""
    return (edges.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
            .where("low <> high").distinct().checkpoint())


def _roots(joined: DataFrame) -> DataFrame:
    """(node, root) with the end of each node's chain of roots; a chain's length halves with each step."""
    while True:
        joined = joined.select("node", "root").checkpoint()
        further = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
        if joined.join(further, "root", "left_semi").isEmpty():
            return joined
        joined = joined.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))


def _numbered(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph linking each actor to every repository it acted on, with a number for each node.

    Returns the nodes (``node``, ``node_kind``, ``node_name``) and the distinct edges
    (``actor``, ``repo``), which hold numbers only.
    """
    def side(kind: str, name: str) -> DataFrame:
        return fact.where(F.col(name).isNotNull()).select(F.lit(kind).alias("node_kind"), F.col(name).alias("node_name")).distinct()

    # Numbers depend on where a row is computed, so they are stored before use.
    nodes = side("actor", "actor_login").unionByName(side("repo", "repo_name")).select(
        F.monotonically_increasing_id().alias("node"), "node_kind", "node_name").checkpoint()
    edges = fact.select("actor_login", "repo_name").dropna().distinct()
    for kind, name in (("actor", "actor_login"), ("repo", "repo_name")):
        numbers = nodes.where(F.col("node_kind") == kind).select(F.col("node_name").alias(name), F.col("node").alias(kind))
        edges = edges.join(numbers, name).drop(name)
    return nodes, edges.select("actor", "repo").checkpoint()


def actor_repo_components(fact: DataFrame) -> DataFrame:
    """Components of the graph linking each actor to every repository it acted on.

    Node labels are 'a:<login>' and 'r:<name>'; a component is named by its
    smallest label.  One row per node with the component and its size.
    """
    shared_dir(fact.sparkSession)
    nodes, edges = _numbered(fact)
    found = connected_components(nodes, edges.select(F.col("actor").alias("src"), F.col("repo").alias("dst")))
    placed = nodes.join(found.withColumnRenamed("component", "number"), "node")
    label = F.concat(F.when(F.col("node_kind") == "actor", "a:").otherwise("r:"), "node_name")
    named = placed.groupBy("number").agg(F.min(label).alias("component"), F.count(F.lit(1)).alias("component_size"))
    return placed.join(named, "number").select("node_kind", "node_name", "component", "component_size")


def influence(fact: DataFrame, follow: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Standing of actors and repositories in the graph of who works where, by a random walk.

    The walk follows an edge with probability ``follow`` and else goes on at any
    node.  An edge counts once, however many rows it has, so volume alone earns
    nothing.  One row per node: ``node_kind``, ``node_name``, ``degree`` and ``score``,
    its share of the walk's time.

    Edges only link actors with repositories, so the two sides are solved in
    turns, each step carried further than its own correction (over-relaxation);
    the number of rounds depends on ``tolerance`` and hardly on the graph's size.
    They end once every score is proven to lie within ``tolerance`` times the
    true one.  A round joins all edges twice with one number per node.
    """
    shared_dir(fact.sparkSession)
    names, edges = _numbered(fact)
    degrees = edges.select(F.explode(F.array("actor", "repo")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    nodes = names.join(degrees, "node", "left").withColumn("degree", F.coalesce("degree", F.lit(0))).checkpoint()
    n, alone, ends = nodes.agg(F.count("*"), F.count_if(F.col("degree") == 0), F.sum("degree")).first()
    # What every node gets from jumps, and from nodes without edges, which always jump.
    jump = (1 - follow) / (n - follow * alone) if n else 0.0
    step = 2 / (1 + (1 - follow ** 2) ** 0.5)

    def settle(receivers: DataFrame, receiver: str, givers: DataFrame, giver: str) -> DataFrame:
        """``share``, a node's score per edge, moved towards what the other side's shares make of it."""
        given = edges.join(givers.select(F.col("node").alias(giver), "share"), giver).groupBy(
            F.col(receiver).alias("node")).agg(F.sum("share").alias("given"))
        off = (F.lit(jump) + follow * F.col("given")) / F.col("degree") - F.col("share")
        return receivers.join(given, "node").select(
            "node", "degree", (F.col("share") + step * off).alias("share"), F.abs(off).alias("off")).checkpoint()

    linked = nodes.where("degree > 0").withColumn("share", F.lit(1 / ends if ends else 0.0))
    actors, repos = (linked.where(F.col("node_kind") == kind).select("node", "degree", "share") for kind in ("actor", "repo"))
    while ends:
        actors = settle(actors, "actor", repos, "repo")
        repos = settle(repos, "repo", actors, "actor")
        least, actors_off, repos_off = (
            actors.select("share", F.col("off").alias("actors_off"), F.lit(None).cast("double").alias("repos_off"))
            .union(repos.select("share", F.lit(None).cast("double"), "off"))
            .agg(F.min("share"), F.max("actors_off"), F.max("repos_off")).first())
        # How far any share can still be from its equation, and so from the solution.
        left = max((step - 1) * actors_off + follow * step * repos_off, (step - 1) * repos_off)
        if left / (1 - follow) <= tolerance * least:
            break
    shares = actors.select("node", "share").unionByName(repos.select("node", "share"))
    score = F.when(F.col("degree") > 0, F.col("share") * F.col("degree")).otherwise(jump)
    return nodes.join(shares, "node", "left").select("node_kind", "node_name", "degree", score.alias("score"))
