"""Convert reply trees into training conversations using only DataFrame operations.

A turn is formatted as ``### <role>: <text></turn>`` followed by a newline. In roles and texts, a
backslash escapes every backslash, any ``#`` that follows another, and the slash of ``</turn>``.
Colons in roles are escaped too. Content therefore cannot be mistaken for a delimiter, and removing
the escape characters restores the original.

Each path is ranked as a single row of aggregates. Only the selected paths are expanded into turns
and joined to their texts, so even for a deep tree with many leaves, cost scales with message count.
"""

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    desc_nulls_last,
    encode,
    left,
    length,
    lit,
    make_valid_utf8,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from offblock.llm.frames import hash128
from offblock.operators.keyed import attach, last_by
from offblock.runtime import materialize_as_table

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_TURN_PATTERN = r"(?s)### ((?:[^\\:]++|\\.)*+): (.*?)</turn>\n"

# Ties between turns are broken by a text prefix of this length, then by the content hash.
_SORT_PREFIX_CHARS = 32


def _escape(content: str, pattern: str) -> Column:
    return regexp_replace(coalesce(make_valid_utf8(content), lit("")), pattern, r"\\$0")


def _unescape(content: Column) -> Column:
    return regexp_replace(content, r"(?s)\\(.)", "$1")


def _node_key(id_col: str) -> Column:
    """Build a message's join key. Using a struct makes the join null-safe on ``conv_id``."""
    return struct("conv_id", col(id_col).alias("id"))


def _content_key() -> Column:
    """Hash a message's conversation id, role and text into a join key."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    return hash128(struct("conv_id", role, text)).alias("content")


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each ``node``'s path aggregates and jump tables of its ancestors 1, 2, 4, ... up.

    Uses pointer jumping: each self-join doubles the distance covered, so the number of
    iterations is logarithmic in the tree depth.
    """
    max_conv_size = (
        nodes.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0
    )
    parent_lookup = nodes.selectExpr("node AS parent", "node AS ancestor")
    metrics = {
        "n_turns": "1L",
        "n_scored": "bigint(score IS NOT NULL)",
        "total": "nvl(score, 0)",
    }
    init_exprs = [f"{expr} AS {name}" for name, expr in metrics.items()]
    merge_exprs = [f"{name} + above.{name} AS {name}" for name in metrics]
    paths = materialize_as_table(
        attach(nodes, parent_lookup, ["parent"]).selectExpr(
            "node", "ancestor", *init_exprs
        )
    )

    resolved = paths.filter("ancestor IS NULL")
    jump_tables = []
    pending = paths.filter("ancestor IS NOT NULL")
    # A path that is still unresolved once it exceeds the largest conversation contains a cycle.
    while 2 ** len(jump_tables) < max_conv_size and not pending.isEmpty():
        jump_tables.append(pending.select("node", "ancestor"))
        ancestor_cols = col("node").alias("ancestor"), struct(
            "ancestor", *metrics
        ).alias("above")
        paths = pending.join(
            resolved.unionByName(pending).select(*ancestor_cols), "ancestor"
        )
        paths = materialize_as_table(
            paths.selectExpr("node", "above.ancestor", *merge_exprs)
        )
        resolved = resolved.unionByName(paths.filter("ancestor IS NULL"))
        pending = paths.filter("ancestor IS NOT NULL")
    return resolved, jump_tables


def _rank_branches(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the paths ending in a ``leaf``, with their mean ``score`` and rank as ``branch``."""
    sort_cols = desc_nulls_last("score"), desc("n_turns"), "leaf"
    mean_score_expr = "round(try_divide(total, n_scored), 9) AS score"
    return (
        paths.join(nodes.selectExpr("parent AS node").distinct(), "node", "left_anti")
        .selectExpr("node.conv_id", "node AS leaf", mean_score_expr, "n_turns")
        .withColumn(
            "branch",
            row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols)),
        )
    )


def _expand_branches(branches: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each branch to one row per ``node``, with its ``height`` above the ``leaf``."""
    paths = branches.selectExpr("leaf", "leaf AS node", "0L AS height")
    for level in reversed(range(len(jump_tables))):
        stack_expr = (
            f"stack(2, node, height, ancestor, height + {2**level}) AS (node, height)"
        )
        paths = attach(paths, jump_tables[level], ["node"]).selectExpr(
            "leaf", stack_expr
        )
        paths = paths.filter("node IS NOT NULL")
    return paths


def _format_branches(
    nodes: DataFrame, texts: DataFrame, n_branches: int | None, loss_role: str
) -> DataFrame:
    """Select the top-ranked paths through ``nodes`` and format them using ``texts``."""
    nodes = materialize_as_table(nodes)
    paths, jump_tables = _compute_root_paths(nodes)
    branches = _rank_branches(paths, nodes)
    if n_branches is not None:
        branches = branches.filter(col("branch") <= n_branches)
    branches = materialize_as_table(branches)
    branch_nodes = _expand_branches(branches, jump_tables).join(nodes, "node")
    branch_nodes = materialize_as_table(
        branch_nodes.select("leaf", "height", "content")
    )

    role_prefix = concat(
        lit(_OPEN), _escape("role", f"{_ESCAPE_PATTERN}|:"), lit(_AFTER_ROLE)
    )
    distinct_texts = texts.select(_content_key(), "role", "text").dropDuplicates(
        ["content"]
    )
    turns = distinct_texts.withColumn("body", _escape("text", _ESCAPE_PATTERN)).select(
        "content",
        concat(role_prefix, "body", lit(_CLOSE)).alias("written"),
        when(col("role") == loss_role, length("body")).alias("n_masked"),
    )
    root_to_leaf_window = Window.partitionBy("leaf").orderBy(desc("height"))
    span = struct((col("end") - col("n_masked")).alias("start"), "end")
    ordered_turns = sort_array(collect_list(struct("end", "written")))["written"]
    return (
        branch_nodes.join(turns, "content")
        .withColumn(
            "end", F.sum(length("written")).over(root_to_leaf_window) - len(_CLOSE)
        )
        .groupBy("leaf")
        .agg(
            array_join(ordered_turns, "").alias("formatted"),
            sort_array(collect_list(when(col("n_masked") >= 0, span))).alias(
                "loss_spans"
            ),
        )
        .join(branches, "leaf")
        .withColumn("leaf_id", col("leaf.id"))
        .select(
            "conv_id",
            "branch",
            "leaf_id",
            "score",
            "n_turns",
            "formatted",
            "loss_spans",
        )
    )


def format_reply_trees(
    messages: DataFrame, n_branches: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``n_branches`` root-to-leaf paths of each conversation, or all if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Branches are ranked by mean score, with ties broken by longer path
    and then by smaller leaf id. The result has ``conv_id``, ``branch`` (one-based rank),
    ``leaf_id``, ``score``, ``n_turns``, ``formatted`` and ``loss_spans``, which holds the ``start``
    and ``end`` offsets in ``formatted`` of each ``loss_role`` text.

    Null roles and texts are treated as empty, and null or NaN scores are ignored. A message with
    a null or unknown parent is a root. Messages without an id and paths that never reach a root
    are dropped. Rows with the same ids are deduplicated, keeping the highest score. Null is a
    valid conversation id. Texts are never truncated.
    """
    nodes = messages.filter("message_id IS NOT NULL").select(
        _node_key("message_id").alias("node"),
        _node_key("parent_id").alias("parent"),
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        _content_key(),
    )
    return _format_branches(
        last_by(nodes, ["node"], ["score"]), messages, n_branches, loss_role
    )


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format linear conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output schema matches :func:`format_reply_trees`. Every row is kept and treated as a reply
    to the previous one. Null turns sort last, and ties are broken by role and then by text prefix.
    """
    text_prefix = left("text", lit(_SORT_PREFIX_CHARS)).alias("opening")
    sort_cols = [*map(asc_nulls_last, ("turn", "role")), "opening", "content"]
    nodes = (
        turns.select("conv_id", "turn", "role", text_prefix, _content_key())
        .withColumn(
            "id", row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
        )
        .withColumn("before", col("id") - 1)
        .select(
            _node_key("id").alias("node"),
            _node_key("before").alias("parent"),
            "content",
        )
    )
    return _format_branches(
        nodes.withColumn("score", lit(None).cast("double")), turns, 1, loss_role
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into structs of the original ``role`` and ``text``."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            _unescape(role).alias("role"), _unescape(text).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by the loss mask, in order.

    Spans are sliced from fixed-width UTF-32 so that seeking to an offset takes constant time.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = utf32.substr(
            4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
        return _unescape(decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32"))

    # Wrap in a one-element array so the text is encoded once instead of once per span.
    encoded = array(encode(formatted, "UTF-32"))
    return transform(
        encoded, lambda utf32: transform(loss_spans, lambda s: extract_span(utf32, s))
    )[0]
