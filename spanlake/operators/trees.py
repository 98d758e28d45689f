"""Traverse span trees of any depth and size.

The traversal uses pointer jumping: each iteration replaces a span's ancestor pointer with that ancestor's
pointer, doubling the distance covered. A tree of depth d takes about log2(d) iterations. Traces are never
collected into a single task and (ancestor, descendant) pairs are never materialized. A span leaves the
working set as soon as its result is final, which takes two or three iterations for typical shallow traces.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.functions.times import duration_us
from spanlake.operators.spans import get_latest_spans, is_error, token_count
from spanlake.schemas import SPAN_KEY


def traverse_ancestors(
    edges: DataFrame, metric_columns: Sequence[str] = ()
) -> DataFrame:
    """Follow `parent_id` upward from every span. `edges` must have one row per span.

    Returns each span's `state` (`rooted`, `orphaned` or `cyclic`), its topmost ancestor (`top`) and its `depth`
    below that ancestor. If `metric_columns` is given, also returns each metric summed over the span's subtree
    and the span's `height` above its deepest descendant. Only `state` is meaningful for a cyclic span.
    """
    scratch = ScratchDirectory(edges.sparkSession, "trees")
    scratch.remove_with_application()
    subtree_exprs = ["0L AS height", *metric_columns] if metric_columns else []
    initial_state = edges.selectExpr(
        *SPAN_KEY,
        "parent_id AS next",
        "span_id AS top",
        "0L AS depth",
        "false AS orphaned",
        *subtree_exprs,
    )
    working_set, active_count = _stage_iteration(scratch, initial_state)
    finished_dfs, stride = [], 1
    while active_count:
        working_set, new_active_count = _stage_iteration(
            scratch, _jump_pointers(working_set, stride, metric_columns)
        )
        finished_dfs.append(
            working_set.where("next IS NULL AND NOT reached").drop("reached")
        )
        working_set = working_set.where("next IS NOT NULL OR reached").drop("reached")
        # Each iteration resolves at least the shortest remaining chain, so no progress means only cycles are left.
        active_count = new_active_count if new_active_count < active_count else 0
        stride *= 2
    state = F.expr(
        "CASE WHEN next IS NOT NULL THEN 'cyclic' WHEN orphaned THEN 'orphaned' ELSE 'rooted' END"
    )
    return (
        reduce(DataFrame.unionByName, finished_dfs, working_set)
        .withColumn("state", state)
        .drop("next", "orphaned")
    )


def _stage_iteration(
    scratch: ScratchDirectory, working_set: DataFrame
) -> tuple[DataFrame, int]:
    observation = Observation()
    staged = scratch.stage(
        working_set.observe(observation, F.count("next").alias("climbing"))
    )
    return staged, observation.get["climbing"]


def _jump_pointers(
    working_set: DataFrame, stride: int, metric_columns: Sequence[str]
) -> DataFrame:
    """Run one iteration. On entry, `next` points `stride` levels up and sums cover fewer than `stride` levels down."""
    active_spans = working_set.where("next IS NOT NULL")
    ancestors = working_set.selectExpr(
        "project", "span_id AS probe", "struct(next, top, depth, orphaned) AS above"
    )
    ancestor_updates = {
        "next": "above.next",
        "top": "coalesce(above.top, top)",
        "depth": f"coalesce(above.depth + {stride}, depth)",
        "orphaned": "coalesce(above.orphaned, true)",
    }
    joined = join_lookup_table(
        active_spans.withColumn("probe", F.col("next")), ancestors, ["probe", "project"]
    )
    updated_spans = joined.selectExpr(
        *(
            f"{ancestor_updates.get(name, name)} AS {name}"
            for name in working_set.columns
        )
    )

    agg_exprs = ["true AS arrived"]
    subtree_updates = {"reached": F.isnotnull("below")}
    if metric_columns:
        agg_exprs += [
            "max(height) AS height",
            *(f"try_sum({name}) AS {name}" for name in metric_columns),
        ]
        subtree_updates["height"] = F.expr(f"coalesce(below.height + {stride}, height)")
        subtree_updates |= {
            name: F.expr(f"try_add({name}, coalesce(below.{name}, 0))")
            for name in metric_columns
        }
    descendant_agg = F.expr(f"struct({', '.join(agg_exprs)}) AS below")
    descendant_totals = active_spans.groupBy(
        F.col("next").alias("span_id"), "project"
    ).agg(descendant_agg)
    all_spans = updated_spans.union(working_set.where("next IS NULL"))
    return (
        all_spans.join(descendant_totals, SPAN_KEY, "left")
        .withColumns(subtree_updates)
        .drop("below")
    )


def compute_span_depths(spans: DataFrame) -> DataFrame:
    """Return each span's topmost ancestor, depth and state (rooted, orphaned or cyclic)."""
    return traverse_ancestors(get_latest_spans(spans, "parent_id")).selectExpr(
        "project",
        "span_id",
        "state",
        "if(state = 'cyclic', NULL, top) AS top_span_id",
        "if(state = 'cyclic', NULL, depth) AS depth",
    )


def compute_subtree_totals(spans: DataFrame) -> DataFrame:
    """Compute span, token and error totals for each span's subtree, excluding spans in or below a cycle."""
    metrics = {
        "subtree_spans": F.lit(1).cast("long"),
        "subtree_tokens": token_count(),
        "subtree_errors": is_error().cast("long"),
    }
    edges = get_latest_spans(spans.withColumns(metrics), "parent_id", *metrics)
    return (
        traverse_ancestors(edges, list(metrics))
        .where("state != 'cyclic'")
        .select("project", "span_id", *metrics, "height")
    )


def find_critical_paths(spans: DataFrame) -> DataFrame:
    """Return the critical path from each root, following the last child to finish at each level."""
    latest_spans = get_latest_spans(
        spans.withColumn("duration_us", duration_us()),
        "parent_id",
        "end_time",
        "name",
        "duration_us",
    )
    # Select the last child to finish per parent; each root is its own group. The selected spans form linear chains.
    last_to_finish = F.expr(
        "min(struct(-unix_micros(end_time) AS earliness, span_id, name, duration_us)) AS winner"
    )
    candidates = (
        latest_spans.where("parent_id IS NULL OR end_time IS NOT NULL")
        .groupBy(
            F.expr("coalesce(parent_id, span_id) AS contest"), "parent_id", "project"
        )
        .agg(last_to_finish)
        .select(
            "project",
            "parent_id",
            "winner.span_id",
            "winner.name",
            "winner.duration_us",
        )
        .transform(checkpoint)
    )
    path_spans = (
        traverse_ancestors(candidates)
        .where("state = 'rooted'")
        .join(candidates, SPAN_KEY)
    )
    return path_spans.selectExpr(
        "project",
        "top AS root_span_id",
        "depth AS step",
        "span_id",
        "name",
        "duration_us",
    )
