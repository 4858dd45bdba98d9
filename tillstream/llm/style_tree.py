"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree by combining nodes at the same layout position. A node's importance,
from 0 to 1, is derived from two entropies:

- Content: a text block repeated across many pages has high entropy and is part of the template.
- Presentation: a node whose children are arranged differently from page to page is likely to contain an article.

Link text does not count toward importance. Nodes marked up as menus, ads or comments are treated as boilerplate,
which covers the cases entropy cannot detect: single-page hosts and reader comments.

In each page, the node with the most important text is the core. Branches of much lower importance are pruned, along
with anything before the headline or after the core's branch. The tree is a Spark table built from aggregates, so a
host may have any number of pages. Each distinct layout is classified only once.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.html_outline import Node, Outline
from tillstream.llm.tasks import store, sanitize_text, with_computed_columns
from tillstream.operators.relational import broadcast_if_small, unique_column_name
from tillstream.operators.skew import HotKeys
from tillstream.scratch import temporary_folder

CONTENT_WEIGHT = 0.9
# A branch is pruned if its importance is below this fraction of the core node's importance.
MIN_RELATIVE_IMPORTANCE = 0.4

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
DIGITS_PATTERN = re.compile(r"[0-9]+")

NODES_SCHEMA = """layout bigint, nodes array<struct<node: bigint, container: bigint, trail: string, branch: string,
    has_headline: boolean, is_furniture: boolean, style: bigint, chars: bigint, link_chars: bigint,
    features: array<bigint>>>"""


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest("\0".join(map(str, parts)).encode()) >> 1


def _compute_layout_keys(host: str, outline: Outline) -> tuple[int, dict[Node, int]]:
    """Return the page's layout key and the key of each of its nodes in the host's style tree."""
    keys = {outline.nodes[0]: _hash(host)}
    for node in outline.nodes[1:]:
        # Sibling containers with the same path are distinguished by position. Sibling paragraphs with the same path
        # share one key, so a stock phrase among them is not removed as boilerplate.
        position = (
            (node.ordinal, node.parent.children[node.trail])
            if node.container is node
            else ()
        )
        keys[node] = _hash(keys[node.parent], node.trail, *position)
    node_signatures = (
        (key, node.has_headline, node.is_furniture, bool(node.texts))
        for node, key in keys.items()
    )
    return _hash(*node_signatures), keys


def _extract_nodes(host: str, html: str) -> tuple[int, list[tuple]]:
    layout_key, keys = _compute_layout_keys(host, Outline(html))
    rows = []
    for node, key in keys.items():
        if num_chars := sum(map(len, node.texts)):
            # Strip digits so that template blocks differing only in numbers, such as dates and counters, hash the same.
            features = list(
                {_hash(DIGITS_PATTERN.sub("", text)) for text in node.texts}
            )
            branch = node.article_trail or node.container.trail
            layout_fields = (
                key,
                keys[node.container],
                node.trail,
                branch,
                node.has_headline,
                node.is_furniture,
            )
            rows.append(
                (
                    *layout_fields,
                    _hash(*node.style),
                    num_chars,
                    min(node.link_chars, num_chars),
                    features,
                )
            )
    return layout_key, rows


def _extract_blocks(host: str, html: str) -> tuple[int, list[tuple]]:
    outline = Outline(html)
    positions = {
        node: position
        for position, node in enumerate(node for node in outline.nodes if node.texts)
    }
    return _compute_layout_keys(host, outline)[0], [
        (positions[node], text) for node, text in outline.blocks
    ]


def _parse_pages(parse, hosts: pa.Array, htmls: pa.Array) -> Iterator[tuple]:
    return zip(*map(parse, hosts.to_pylist(), htmls.to_pylist()))


def _host_and_html() -> tuple[Column, Column]:
    """Return the host and sanitized HTML columns. A page without a host is its own site, keyed by its HTML hash."""
    host = F.nullif(
        F.lower(F.regexp_extract(sanitize_text("url"), HOST_PATTERN, 1)), F.lit("")
    )
    return F.coalesce(host, F.md5(sanitize_text("html"))), sanitize_text("html")


def site_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the page count (`pages`), `mean_chars` and `importance` of each `node` that contains text."""
    nodes = outlines.select(F.inline("nodes"))
    style_counts = nodes.groupBy("node", "style").agg(
        F.count("*").alias("n"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
    )
    presentation_stats = style_counts.groupBy("node").agg(
        F.sum("n").alias("pages"),
        (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(
            "style_entropy"
        ),
        (F.sum("chars") / F.sum("n")).alias("mean_chars"),
        (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
    )
    features = nodes.select("node", F.explode("features").alias("feature"))
    feature_entropy = features.groupBy("node", "feature").agg(
        F.log(F.count("*")).alias("entropy")
    )
    content_stats = feature_entropy.groupBy("node").agg(
        F.avg(F.exp(-F.col("entropy"))).alias("novelty")
    )

    # Both scores range from 0 (identical on all pages) to 1 (different on every page).
    num_pages = F.col("pages")
    content_score = (F.col("novelty") * num_pages - 1) / (num_pages - 1)
    presentation_score = F.col("style_entropy") / F.log(num_pages)
    score = F.when(
        num_pages > 1,
        CONTENT_WEIGHT * content_score + (1 - CONTENT_WEIGHT) * presentation_score,
    ).otherwise(1.0)
    # Round to mask floating-point differences caused by summation order.
    importance = F.round(score * (1 - F.col("link_share")), 9).alias("importance")
    return presentation_stats.join(content_stats, "node").select(
        "node", "pages", "mean_chars", importance
    )


def _classify_layout_nodes(
    outlines: DataFrame,
    tree: DataFrame,
    min_relative_importance: float,
    trust_markup: bool,
) -> DataFrame:
    """Return one row per `layout` with the `is_kept` and `is_main` flags of each of its nodes."""
    nodes = outlines.select("layout", F.posexplode("nodes").alias("place", "node"))
    fields = (
        f"node.{name}"
        for name in (
            "node",
            "container",
            "trail",
            "branch",
            "has_headline",
            "is_furniture",
        )
    )
    nodes = nodes.select("layout", "place", *fields).distinct().join(tree, "node")

    # Each window partition and collected list below holds only the nodes of a single page.
    layout_window = Window.partitionBy("layout")
    is_eligible = ~(F.col("is_furniture") & F.lit(trust_markup))
    weighted_chars = F.when(
        is_eligible, F.col("importance") * F.col("mean_chars")
    ).cast("decimal(24,6)")
    nodes = nodes.withColumn(
        "container_mass",
        F.sum(weighted_chars).over(
            layout_window.orderBy("container").rangeBetween(0, 0)
        ),
    )
    ranking_key = F.struct(
        "container_mass", weighted_chars, "mean_chars", -F.col("place")
    )
    nodes = nodes.withColumn(
        "core",
        F.max_by(F.struct("place", "importance", "branch"), ranking_key).over(
            layout_window
        ),
    )
    nodes = nodes.withColumn(
        "is_kept",
        is_eligible
        & (F.col("importance") >= min_relative_importance * F.col("core.importance")),
    )

    is_headline_candidate = (
        F.col("is_kept")
        & F.col("has_headline")
        & (F.col("place") <= F.col("core.place"))
    )
    is_headline = F.col("place").eqNullSafe(
        F.max(F.when(is_headline_candidate, F.col("place"))).over(layout_window)
    )
    is_on_core_branch = F.startswith("trail", "core.branch") | F.startswith(
        "core.branch", "trail"
    )
    nodes = nodes.withColumn(
        "is_main", F.col("is_kept") & (is_on_core_branch | is_headline)
    )
    node_flags = F.sort_array(F.collect_list(F.struct("place", "is_kept", "is_main")))
    return nodes.groupBy("layout").agg(node_flags.alias("verdicts"))


def _main_text(blocks: Column, node_flags: Column) -> Column:
    """Concatenate the blocks flagged `is_kept`, from the first main block through the last."""
    is_main = F.transform(blocks, lambda block: node_flags[block["place"]]["is_main"])
    first_pos = F.array_position(is_main, True)
    last_pos_from_end = F.array_position(F.reverse(is_main), True)
    span = F.slice(
        blocks,
        first_pos.cast("int"),
        (F.size(blocks) - last_pos_from_end - first_pos + 2).cast("int"),
    )
    content_blocks = F.filter(span, lambda block: node_flags[block["place"]]["is_kept"])
    return F.when(first_pos > 0, F.array_join(content_blocks["text"], "\n")).otherwise(
        ""
    )


def extract_main_text(
    pages: DataFrame,
    min_relative_importance: float = MIN_RELATIVE_IMPORTANCE,
    trust_markup: bool = True,
) -> DataFrame:
    """Add or replace `text` with the article text of each row of `pages` (url, html), or "" if there is none.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A line break ends a block. Null `html` is treated as empty, and a page without a host is classified on its own.
    Duplicate pages get identical text, and if a host has only duplicates, entropy removes nothing. Ties for the
    core go to the first node. Pages may be of any length or depth, and empty input produces empty output.

    To avoid storing a copy of the pages, they are parsed twice: once for the tree and once for their text. They are
    shuffled only if the layout classifications are too large to broadcast, in which case hot layout keys are salted
    by URL.
    """
    layout_col, blocks_col, flags_col = (
        unique_column_name(pages, name) for name in ("layout", "blocks", "verdicts")
    )
    with temporary_folder(pages.sparkSession, "style-tree") as temp_dir:
        parsed = with_computed_columns(
            pages,
            NODES_SCHEMA,
            partial(_parse_pages, _extract_nodes),
            *_host_and_html(),
        )
        outlines = store(parsed.select("layout", "nodes"), "outlines", temp_dir)
        tree = store(site_style_tree(outlines), "tree", temp_dir)
        classified_layouts = store(
            _classify_layout_nodes(
                outlines, tree, min_relative_importance, trust_markup
            ),
            "layouts",
        )
        hot_keys = HotKeys.of(
            outlines.select(F.col("layout").alias(layout_col)), layout_col
        )

    schema_ddl = (
        f"{layout_col} bigint, {blocks_col} array<struct<place: int, text: string>>"
    )
    parsed = with_computed_columns(
        pages, schema_ddl, partial(_parse_pages, _extract_blocks), *_host_and_html()
    )
    joined = hot_keys.join(
        parsed,
        broadcast_if_small(classified_layouts).toDF(layout_col, flags_col),
        "left",
        spread_by=["url"],
    )
    return joined.withColumn(
        "text", _main_text(F.col(blocks_col), F.col(flags_col))
    ).drop(layout_col, blocks_col, flags_col)
