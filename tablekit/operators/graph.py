"""Walks over graphs stored as edge DataFrames.

Every round is one distributed join, checkpointed into the shared folder so
that the plan never grows with the number of rounds and a lost executor
recomputes one round only. The transitive closure grows a frontier (rounds
equal the longest shortest path); the walk to the top of a parent chain
uses pointer jumping (rounds grow with the logarithm of the chain length)
and falls back to a step-by-step walk only inside components that contain
a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from tablekit.session import ensure_checkpoint_dir


def _checkpoint_counting(df: DataFrame, condition: Column | None = None) -> tuple[DataFrame, int]:
    """Checkpoint df and count its rows meeting condition in the same job,
    through an observed metric, so a round needs no second job to decide
    whether to continue."""
    obs = Observation()
    counted = F.count(F.lit(1)) if condition is None else F.count(F.when(condition, 1))
    out = df.observe(obs, counted.alias("n")).checkpoint()
    return out, int(obs.get["n"])


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(src, dst, depth): every dst reachable from src by one or more edges,
    depth the fewest edges. Cycles are fine: a node on a cycle reaches
    itself."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    found = [e.select("a", "b", F.lit(1).alias("depth"))]
    frontier = e
    depth = 1
    while True:
        seen = found[0]
        for part in found[1:]:
            seen = seen.unionByName(part)
        step = (frontier.join(e.withColumnRenamed("a", "m").withColumnRenamed("b", "nb"),
                              F.col("b") == F.col("m"))
                .select("a", F.col("nb").alias("b")).distinct()
                .join(seen.select("a", "b"), ["a", "b"], "left_anti"))
        step, found_now = _checkpoint_counting(step)
        if found_now == 0:
            break
        depth += 1
        found.append(step.withColumn("depth", F.lit(depth)))
        frontier = step
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(F.col("a").alias(src), F.col("b").alias(dst), F.col("depth").cast("int"))


def _walk_with_visited(links: DataFrame, keep_path: bool = False) -> DataFrame:
    """(start, top, levels) by stepping one link per round; each walk
    carries the nodes it visited, so cycles end before a repeat. Used for
    the components that contain a cycle, where pointer jumping never
    settles. links: (_n, _p) with _p NULL or naming a node of links."""
    walks = links.select(F.col("_n").alias("start"), F.col("_n").alias("cur"), F.col("_p").alias("nxt"),
                         F.lit(0).alias("levels"), F.array(F.col("_n")).alias("path"))
    done_parts = []
    while True:
        stepped = walks.join(links, F.col("nxt") == F.col("_n"), "left")
        can_move = F.col("_n").isNotNull() & ~F.array_contains(F.col("path"), F.col("_n"))
        stepped, moving = _checkpoint_counting(stepped.withColumn("_move", F.coalesce(can_move, F.lit(False))),
                                               F.col("_move"))
        done_parts.append(stepped.where(~F.col("_move")).select("start", F.col("cur").alias("top"), "levels",
                                                                *(["path"] if keep_path else [])))
        walks = (stepped.where(F.col("_move"))
                 .select("start", F.col("_n").alias("cur"), F.col("_p").alias("nxt"),
                         (F.col("levels") + 1).alias("levels"),
                         F.concat(F.col("path"), F.array(F.col("_n"))).alias("path")))
        if moving == 0:
            break
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return result


def walk_to_top(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, top, levels): follow parent links from every node until the
    link is NULL, names no node, or returns to a node already on this walk.

    Chains that end at a top settle by pointer jumping. A round in which no
    further node settles leaves only nodes whose chains run into a cycle;
    those are walked one link per round, each walk carrying the nodes it
    visited so it stops before a repeat.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Links to parents that are not nodes end the walk: resolve them first.
    ids = nodes.select(F.col(node).alias("_id"))
    links = (nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_raw"))
             .join(ids, F.col("_raw") == F.col("_id"), "left")
             .select("_n", F.col("_id").alias("_p")).checkpoint())
    # Pointer jumping: jump = (node, target, steps, settled). A top node
    # (no parent) points at itself with 0 steps and is settled. Each round
    # replaces an unsettled target by the target's own jump, doubling the
    # distance covered, so a chain of depth D settles in log2(D) rounds.
    jump, open_before = _checkpoint_counting(
        links.select(F.col("_n").alias("n"), F.coalesce("_p", "_n").alias("t"),
                     F.when(F.col("_p").isNull(), 0).otherwise(1).alias("d"),
                     F.col("_p").isNull().alias("s")), ~F.col("s"))
    while open_before > 0:
        settled = jump.where(F.col("s"))
        nxt = (jump.where(~F.col("s"))
               .join(jump.select(F.col("n").alias("_m"), F.col("t").alias("_t"), F.col("d").alias("_d"),
                                 F.col("s").alias("_s")), F.col("t") == F.col("_m"))
               .select("n", F.col("_t").alias("t"), (F.col("d") + F.col("_d")).alias("d"), F.col("_s").alias("s")))
        jump, open_now = _checkpoint_counting(settled.unionByName(nxt), ~F.col("s"))
        if open_now == open_before:
            break
        open_before = open_now
    # Whatever is still unsettled can never reach a top: its chain runs into
    # a cycle. Those components are walked step by step with visited sets.
    chained = jump.where(F.col("s")).select(F.col("n").alias("start"), F.col("t").alias("top"),
                                            F.col("d").alias("levels"))
    cyclic = links.join(jump.where(~F.col("s")).select(F.col("n").alias("_n")), "_n", "left_semi")
    if open_before > 0:
        chained = chained.unionByName(_walk_with_visited(cyclic.checkpoint()))
    return chained.select(F.col("start").alias(node), "top", F.col("levels").cast("int"))


def _resolved_links(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(_n, _p): each node and its parent when the parent is a node, else NULL."""
    ids = nodes.select(F.col(node).alias("_id"))
    return (nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_raw"))
            .join(ids, F.col("_raw") == F.col("_id"), "left")
            .select("_n", F.col("_id").alias("_p")))


def descendant_counts(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, direct, total) for every node that is some other node's parent:
    direct children, and all nodes whose upward walk (stopping before a
    repeat) passes through it, each counted once.

    Chains ending at a top use pointer doubling on partial sums. With
    J_k(x) the 2^k-th ancestor of x and S_k(m) the descendants of m within
    2^k steps, S_k+1(m) = S_k(m) + sum of S_k(x) over x with J_k(x) = m
    and J_k+1 = J_k(J_k): log2(depth) rounds, each an aggregation and a
    join, never listing ancestor pairs. Components with a cycle hold only
    each other's descendants; they are walked with visited paths."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    links = _resolved_links(nodes, node, parent).checkpoint()
    # Which nodes reach a top: the walk's own settling rounds tell.
    tops = walk_to_top(nodes.select(node, parent), node, parent)
    proper = links.where(F.col("_p").isNotNull() & (F.col("_p") != F.col("_n")))
    direct = proper.groupBy(F.col("_p").alias("_m")).agg(F.count(F.lit(1)).alias("direct"))
    # Tree part: nodes whose walk ends at a top without meeting a cycle are
    # exactly those whose top has no parent.
    top_is_root = (tops.join(links.select(F.col("_n").alias("top"), F.col("_p").alias("_tp")), "top")
                   .where(F.col("_tp").isNull()).select(F.col(node).alias("_n")))
    tree = links.join(top_is_root, "_n", "left_semi")
    state, pending = _checkpoint_counting(
        tree.join(direct.select(F.col("_m").alias("_n"), "direct"), "_n", "left")
        .select(F.col("_n").alias("n"), F.col("_p").alias("j"),
                F.coalesce(F.col("direct"), F.lit(0)).cast("bigint").alias("s")), F.col("j").isNotNull())
    while pending > 0:
        add = (state.where(F.col("j").isNotNull()).groupBy(F.col("j").alias("_a"))
               .agg(F.sum("s").alias("_add")))
        up = state.select(F.col("n").alias("_u"), F.col("j").alias("_uj"))
        state, pending = _checkpoint_counting(
            state.join(add, F.col("n") == F.col("_a"), "left")
            .join(up, F.col("j") == F.col("_u"), "left")
            .select("n", F.col("_uj").alias("j"), (F.col("s") + F.coalesce(F.col("_add"), F.lit(0))).alias("s")),
            F.col("j").isNotNull())
    totals = state.select(F.col("n").alias("_m"), F.col("s").alias("total"))
    # Cyclic components: every walk lists the nodes it passes; each passed
    # node other than the start counts the start once.
    cyclic = links.join(top_is_root, "_n", "left_anti")
    if not cyclic.isEmpty():
        walked = _walk_with_visited(cyclic.checkpoint(), keep_path=True)
        passed = (walked.select("start", F.explode("path").alias("_m")).where(F.col("_m") != F.col("start"))
                  .groupBy("_m").agg(F.count(F.lit(1)).alias("total")))
        totals = totals.unionByName(passed)
    return (direct.join(totals, "_m", "left")
            .select(F.col("_m").alias(node), F.col("direct").cast("bigint"),
                    F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")))
