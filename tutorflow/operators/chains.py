"""Following parent links: chain roots, depths and paths, and downlines.

``follow_chains`` uses pointer jumping: every round each node jumps to
the ancestor its current ancestor has reached, so the covered distance
doubles and a chain of length d is resolved in about log2(d) rounds.
A node whose chain revisits a node never reaches a root; after the
covered distance passes the number of nodes it is reported as cyclic
(null root and depth).

``downline`` adds up the members of each distance level by level, so what it
stores grows with the nodes and the height of their trees, not with the pairs
of ancestor and member.  Only nodes whose chain runs into a cycle are walked
pair by pair, keeping each pair once, which ends the walk.

Both cut the plan's lineage every round with ``DataFrame.checkpoint``,
which writes to the session's checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorflow.session import ensure_context_checkpoint


def _valid_parents(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    ids = nodes.select(F.col(node).alias("_pid"))
    return (nodes.join(ids, F.col(parent) == F.col("_pid"), "left")
            .select(F.col(node).alias("v"),
                    F.when(F.col("_pid").isNotNull(), F.col(parent)).alias("p")))


def follow_chains(nodes: DataFrame, node: str, parent: str, label: str | None = None,
                  max_rounds: int = 64) -> DataFrame:
    """Per node: root (end of its parent chain), depth and, with ``label``,
    the labels from the root down to the node.

    A parent that names no node ends the chain.  Output columns: node,
    root_id, depth and (with ``label``) path as ARRAY<label type>;
    all null for nodes whose chain revisits a node.
    """
    ensure_context_checkpoint(nodes.sparkSession)
    edges = _valid_parents(nodes, node, parent)
    n_nodes = edges.count()
    cols = [F.col("v"), F.coalesce("p", "v").alias("anc"),
            F.when(F.col("p").isNotNull(), 1).otherwise(0).cast("long").alias("steps")]
    state = edges.select(*cols, F.col("p").isNull().alias("done"))
    if label is not None:
        labels = nodes.select(F.col(node).alias("v"), F.col(label).alias("lab"))
        state = (state.join(labels, "v")
                 .withColumn("seg", F.array("lab")).drop("lab"))
    state = state.checkpoint()
    for _ in range(max_rounds):
        active = state.filter(~F.col("done") & (F.col("steps") <= F.lit(n_nodes)))
        if active.isEmpty():
            break
        other = state.select(*[F.col(c).alias(f"o_{c}") for c in state.columns])
        joined = state.join(other, F.col("anc") == F.col("o_v"), "left")
        jump = ~F.col("done") & (F.col("steps") <= F.lit(n_nodes))
        new_cols = [
            F.col("v"),
            F.when(jump, F.col("o_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(jump, F.col("steps") + F.col("o_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(jump, F.col("o_done")).otherwise(F.col("done")).alias("done"),
        ]
        if label is not None:
            merged = F.when(F.col("o_steps") == 0, F.col("seg")).otherwise(F.concat("o_seg", "seg"))
            new_cols.append(F.when(jump, merged).otherwise(F.col("seg")).alias("seg"))
        state = joined.select(*new_cols).checkpoint()
    ok = F.col("done")
    out = [F.col("v").alias(node),
           F.when(ok, F.col("anc")).alias("root_id"),
           F.when(ok, F.col("steps")).cast("int").alias("depth")]
    if label is not None:
        roots = nodes.select(F.col(node).alias("_r"), F.col(label).alias("_rl"))
        state = state.join(roots, F.col("anc") == F.col("_r"), "left")
        path = F.when(F.col("steps") == 0, F.col("seg")).otherwise(
            F.concat(F.array("_rl"), F.col("seg")))
        out.append(F.when(ok, path).alias("path"))
    return state.select(*out)


def _sizes_in_trees(edges: DataFrame, max_rounds: int) -> DataFrame:
    """(anc, n_downline, levels) for links without cycles: a node has as many
    members at a distance as its children have one link nearer."""
    level = edges.groupBy(F.col("parent").alias("anc")).agg(F.count(F.lit(1)).alias("n"), F.lit(1).alias("dist")).checkpoint()
    levels = [level]
    while not level.isEmpty():
        if len(levels) > max_rounds:
            raise RuntimeError(f"a referral chain is longer than {max_rounds} links; raise max_rounds")
        level = (level.join(edges, F.col("anc") == F.col("child")).groupBy(F.col("parent").alias("anc"))
                 .agg(F.sum("n").alias("n"), F.lit(len(levels) + 1).alias("dist")).checkpoint())
        levels.append(level)
    return (reduce(DataFrame.unionByName, levels).groupBy("anc")
            .agg(F.sum("n").alias("n_downline"), F.max("dist").cast("int").alias("levels")))


def _sizes_with_cycles(edges: DataFrame, max_rounds: int) -> DataFrame:
    """(anc, n_downline, levels) for links that run into cycles."""
    # frontier: (member, ancestor, dist) with ancestor reached by `dist` links
    frontier = edges.select(F.col("child").alias("member"), F.col("parent").alias("anc"),
                            F.lit(1).alias("dist")).checkpoint()
    levels = [frontier]
    for _ in range(max_rounds):
        seen = reduce(DataFrame.unionByName, levels)
        # Each member has one forward path, so a pair repeats only when
        # that path runs around a cycle: the anti join ends it there.
        step = (frontier.join(edges, F.col("anc") == F.col("child"))
                .select("member", F.col("parent").alias("anc"), (F.col("dist") + 1).alias("dist"))
                .filter(F.col("anc") != F.col("member"))
                .join(seen.select("member", "anc"), ["member", "anc"], "left_anti"))
        frontier = step.checkpoint()
        if frontier.isEmpty():
            break
        levels.append(frontier)
    else:
        raise RuntimeError(f"a referral chain is longer than {max_rounds} links; raise max_rounds")
    seen = reduce(DataFrame.unionByName, levels)
    return seen.groupBy("anc").agg(F.count(F.lit(1)).alias("n_downline"), F.max("dist").cast("int").alias("levels"))


def downline(nodes: DataFrame, node: str, parent: str, max_rounds: int = 10_000) -> DataFrame:
    """Per node: direct referrals, size of the whole downline and the
    largest shortest-path distance to a member (0 when none)."""
    ensure_context_checkpoint(nodes.sparkSession)
    edges = (_valid_parents(nodes, node, parent)
             .filter(F.col("p").isNotNull() & (F.col("p") != F.col("v")))
             .select(F.col("v").alias("child"), F.col("p").alias("parent")))
    rooted = follow_chains(nodes, node, parent).select(F.col(node).alias("child"), F.col("root_id").isNull().alias("cyclic"))
    edges = edges.join(rooted, "child").checkpoint()
    cyclic = edges.filter("cyclic")
    per_anc = _sizes_in_trees(edges.filter("NOT cyclic"), max_rounds)
    if not cyclic.isEmpty():
        per_anc = per_anc.unionByName(_sizes_with_cycles(cyclic, max_rounds))
    direct = edges.groupBy("parent").agg(F.count(F.lit(1)).alias("n_direct"))
    ids = nodes.select(F.col(node))
    return (ids.join(direct, F.col(node) == F.col("parent"), "left").drop("parent")
            .join(per_anc, F.col(node) == F.col("anc"), "left").drop("anc")
            .select(node,
                    F.coalesce("n_direct", F.lit(0)).cast("bigint").alias("n_direct"),
                    F.coalesce("n_downline", F.lit(0)).cast("bigint").alias("n_downline"),
                    F.coalesce("levels", F.lit(0)).cast("int").alias("levels")))
