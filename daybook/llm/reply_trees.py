"""Convert reply trees to formatted training conversations using only DataFrame operations.

The length and score of each message's path to the root are computed by pointer jumping, so a tree
of depth n takes about log2(n) self-joins. These joins carry no text or message lists. Only the
top-ranked branches are then expanded, reusing the same jump tables. Message text is shuffled once,
directly to the task that formats its conversation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.llm.chat_template import ChatTemplate
from daybook.llm.documents import null_safe_join_key, to_valid_utf8
from daybook.operators.joins import join_with_known_size
from daybook.scratch import MaterializedTable, materialize

# Trees with more messages are pruned to the selected branches before being shuffled to one task.
LARGE_TREE = 10_000

_BRANCH_KEY = ["key", "branch", "leaf_id", "score"]
_NODE_KEY = ["key", "node"]
_LAST_TURN = 2**63 - 1


def format_best_branches(
    messages: DataFrame,
    n_branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = False,
) -> DataFrame:
    """Return (conv_id, branch, leaf_id, score, n_turns, formatted, loss_spans) per selected path.

    `messages` has conv_id, message_id, parent_id, role, text and score. For each conversation, the
    `n_branches` root-to-leaf paths with the highest mean score are selected. Ties are broken by
    longer path, then by smaller leaf id. `loss_spans` holds the zero-based (start, length), in code
    points, of each `loss_roles` text in `formatted`. Spans include the end-of-turn marker if
    `loss_on_turn_end` is set.

    A message with a null or missing parent is a root. Messages with a null id, and those in or
    below a cycle, are excluded. Duplicate message ids are resolved by keeping the highest score.
    Null scores are treated as 0, null roles and texts as empty, and a null `conv_id` as a regular
    conversation key.
    """
    version = F.struct(
        F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(None))).alias(
            "score"
        ),
        F.col("parent_id").cast(messages.schema["message_id"].dataType).alias("parent"),
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    versions = messages.filter("message_id IS NOT NULL").select(
        null_safe_join_key("conv_id"),
        F.col("message_id").alias("node"),
        version.alias("version"),
    )
    best_edge = F.max(F.struct("version.score", "version.parent")).alias("link")
    grouped = versions.groupBy(*_NODE_KEY).agg(
        best_edge, F.count("*").alias("n_versions")
    )
    nodes = materialize(grouped.select(*_NODE_KEY, "link.*", "n_versions")).rows
    path = _select_best_paths(nodes, n_branches)
    dedup_window = Window.partitionBy(*_NODE_KEY).orderBy(F.desc("version"))
    turns = (
        _with_branch_positions(_prune_large_trees(versions, nodes, path), path)
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
        .select(*_NODE_KEY, "places", "version.role", "version.text")
    )
    return _format_branches(turns, template, loss_roles, loss_on_turn_end)


def format_logs(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = False,
) -> DataFrame:
    """Format a log (conv_id, turn, role, text) as a single-branch tree; see `format_best_branches`.

    Each turn's parent is the preceding turn number, and a null turn is treated as the maximum
    value. Duplicate rows are kept. Rows with the same turn number are ordered by role, then text.
    Null roles and texts are treated as empty.
    """
    node = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("node")
    content_cols = (to_valid_utf8(name).alias(name) for name in ("role", "text"))
    messages = turns.select(null_safe_join_key("conv_id"), node, *content_cols)
    parent = (
        F.lag("node").over(Window.partitionBy("key").orderBy("node")).alias("parent")
    )
    edges = messages.select(*_NODE_KEY, parent, F.lit(0.0).alias("score"))
    path = _select_best_paths(
        materialize(edges.filter("parent IS DISTINCT FROM node")).rows, n_branches=1
    )
    return _format_branches(
        _with_branch_positions(messages, path), template, loss_roles, loss_on_turn_end
    )


def _select_best_paths(nodes: DataFrame, n_branches: int) -> DataFrame:
    """Return one row per node of each selected branch, with its `depth` (1 at the root)."""
    jump_tables = _build_jump_tables(nodes)
    return _expand_ancestors(
        _select_best_leaves(nodes, _union_root_paths(jump_tables), n_branches),
        jump_tables[:-1],
    )


def _build_jump_tables(nodes: DataFrame) -> list[MaterializedTable]:
    """Build jump tables: table j has each node's 2^j-th `ancestor`, path `length` and `total`.

    Once a path includes the root, its ancestor is null and the node is omitted from later tables.
    """
    initial = nodes.selectExpr(
        "key", "node", "parent AS ancestor", "1L AS length", "score AS total"
    )
    jump_tables = [materialize(initial, n_open=F.count("ancestor"))]
    n_unresolved = None
    # If no path reaches its root in an iteration, only cycles remain.
    while jump_tables[-1].metrics["n_open"] not in (0, n_unresolved):
        prev_table = jump_tables[-1]
        n_unresolved = jump_tables[-1].metrics["n_open"]
        unresolved = prev_table.rows.filter("ancestor IS NOT NULL")
        ancestor_paths = unresolved.union(_union_root_paths(jump_tables))
        ancestor_paths = ancestor_paths.toDF(
            "key", "ancestor", "further", "more_length", "more_total"
        )
        joined = join_with_known_size(
            unresolved,
            ancestor_paths,
            ["key", "ancestor"],
            "left",
            jump_tables[0].n_bytes,
        )
        doubled = joined.selectExpr(
            "key",
            "node",
            "further AS ancestor",
            "length + zeroifnull(more_length) AS length",
            "total + zeroifnull(more_total) AS total",
        )
        jump_tables.append(materialize(doubled, n_open=F.count("ancestor")))
    return jump_tables


def _union_root_paths(jump_tables: Sequence[MaterializedTable]) -> DataFrame:
    return union_all(table.rows.filter("ancestor IS NULL") for table in jump_tables)


def _select_best_leaves(
    nodes: DataFrame, root_paths: DataFrame, n_branches: int
) -> DataFrame:
    """Select the top `n_branches` leaves per conversation.

    Spark applies the rank limit before the shuffle, so a wide tree does not become a hot key.
    """
    # Avoid an anti join, which would be repeated for every table in the `root_paths` union.
    parents = nodes.selectExpr("key", "parent AS node", "true AS answered").distinct()
    rank_window = Window.partitionBy("key").orderBy(
        F.desc("score"), F.desc("length"), "node"
    )
    return (
        root_paths.join(parents, ["key", "node"], "left")
        .filter("answered IS NULL")
        .withColumns(
            {"score": F.col("total") / F.col("length"), "leaf_id": F.col("node")}
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= n_branches)
        .select(*_BRANCH_KEY, "node", F.col("length").alias("depth"))
    )


def _expand_ancestors(
    leaves: DataFrame, jump_tables: Sequence[MaterializedTable]
) -> DataFrame:
    """Return the leaves and all their ancestors, reaching each once by binary lifting."""
    path = materialize(leaves).rows
    for level, table in reversed(list(enumerate(jump_tables))):
        ancestors = table.rows.select("key", "node", "ancestor").dropna()
        expandable = path.filter(F.col("depth") > 2**level)
        joined = join_with_known_size(
            expandable, ancestors, ["key", "node"], "inner", table.n_bytes
        )
        new_nodes = joined.selectExpr(
            *_BRANCH_KEY, "ancestor AS node", f"depth - {2**level} AS depth"
        )
        path = path.union(materialize(new_nodes).rows)
    return path


def _prune_large_trees(
    versions: DataFrame, nodes: DataFrame, path: DataFrame
) -> DataFrame:
    """Deduplicate large trees and keep only their messages on `path`. Small trees are unchanged."""
    sizes = nodes.groupBy("key").agg(F.sum("n_versions").alias("size"))
    large_trees = materialize(sizes.filter(F.col("size") > LARGE_TREE).select("key"))
    if not large_trees.n_rows:
        return versions
    small_tree_rows, large_tree_rows = (
        join_with_known_size(
            versions, large_trees.rows, ["key"], how, large_trees.n_bytes
        )
        for how in ("anti", "semi")
    )
    deduplicated = large_tree_rows.groupBy(*_NODE_KEY).agg(
        F.max("version").alias("version")
    )
    return small_tree_rows.unionByName(deduplicated.join(path, _NODE_KEY, "semi"))


def _with_branch_positions(rows: DataFrame, path: DataFrame) -> DataFrame:
    """Partition by conversation and add `places`, each node's positions in the selected branches.

    A join on node would need an extra shuffle, whereas this window shares the formatting shuffle.
    """
    position = F.struct(*path.drop(*_NODE_KEY).columns).alias("place")
    return (
        union_all([rows, path.select(*_NODE_KEY, position)])
        .repartition("key")
        .withColumn(
            "places", F.collect_list("place").over(Window.partitionBy(*_NODE_KEY))
        )
        .filter("place IS NULL")
    )


def _format_branches(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    loss_on_turn_end: bool,
) -> DataFrame:
    tiebreaker = F.row_number().over(
        Window.partitionBy(*_NODE_KEY).orderBy("role", "text")
    )
    segments = turns.withColumn("tie", tiebreaker).select(
        "key",
        F.inline("places"),
        F.col("role").isin(*loss_roles).alias("learned"),
        template.heading(F.col("role")).alias("heading"),
        F.concat(template.escape(F.col("text")), F.lit(template.turn_end)).alias(
            "body"
        ),
        "tie",
    )
    turn_window = Window.partitionBy("key", "branch").orderBy("depth", "tie")
    end = F.col("end")
    length = F.length("body") - (0 if loss_on_turn_end else len(template.turn_end))
    span = F.struct(
        (end - F.length("body")).alias("start"), length.cast("long").alias("length")
    )
    rendered = F.struct(end, F.concat("heading", "body").alias("turn"))
    return (
        segments.withColumn(
            "end", F.sum(F.length("heading") + F.length("body")).over(turn_window)
        )
        .withColumn("span", F.when(F.col("learned"), span))
        .groupBy(*_BRANCH_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list(rendered))["turn"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .select(F.col("key.value").alias("conv_id"), "*")
        .drop("key")
    )
