"""Work-breakdown container tree: full paths and inherited phase dates.

The tree is walked level by level from the roots with one equi-join per
level, so the work is distributed and the number of iterations equals the
tree depth.  A node never reached from a root lies on or under a cycle,
which fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildrisk.sources.workspace import ensure_checkpoint_dir

PATH_SEPARATOR = " / "
CHECKPOINT_EVERY = 8


def container_paths(containers: DataFrame) -> DataFrame:
    """One row per (tenant, container_id): contract_id, depth, path, leaf_name,
    phase_start, phase_end (own, else the nearest ancestor's, per date)."""
    nodes = containers.dropDuplicates(["tenant", "container_id"]).select(
        "tenant", "container_id", "parent_container_id", "contract_id", "container_name",
        "phase_start", "phase_end")
    ids = nodes.select("tenant", F.col("container_id").alias("parent_container_id"),
                       F.lit(True).alias("_parent_exists"))
    flagged = nodes.join(ids, ["tenant", "parent_container_id"], "left")
    is_root = F.col("parent_container_id").isNull() | F.col("_parent_exists").isNull()
    frontier = flagged.where(is_root).select(
        "tenant", "container_id", "contract_id", F.lit(1).alias("depth"),
        F.col("container_name").alias("path"), F.col("container_name").alias("leaf_name"),
        "phase_start", "phase_end")
    children = flagged.where(~is_root).select(
        "tenant", "container_id", "parent_container_id", "contract_id", "container_name",
        F.col("phase_start").alias("_own_start"), F.col("phase_end").alias("_own_end"))
    levels = [frontier]
    level = 1
    while True:
        nxt = (children.join(frontier.select(
            "tenant", F.col("container_id").alias("parent_container_id"),
            F.col("path").alias("_ppath"), F.col("phase_start").alias("_pstart"),
            F.col("phase_end").alias("_pend")), ["tenant", "parent_container_id"])
            .select("tenant", "container_id", "contract_id", F.lit(level + 1).alias("depth"),
                    F.concat_ws(PATH_SEPARATOR, "_ppath", "container_name").alias("path"),
                    F.col("container_name").alias("leaf_name"),
                    F.coalesce("_own_start", "_pstart").alias("phase_start"),
                    F.coalesce("_own_end", "_pend").alias("phase_end")))
        level += 1
        if level % CHECKPOINT_EVERY == 0:
            ensure_checkpoint_dir(containers.sparkSession)
            nxt = nxt.checkpoint()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    reached = out.count()
    total = nodes.count()
    if reached != total:
        raise RuntimeError(
            f"container tree has a cycle: {total - reached} nodes are not reachable from a root")
    return out.select("tenant", "container_id", "contract_id", F.col("depth").cast("int"),
                      "path", "leaf_name", "phase_start", "phase_end")
