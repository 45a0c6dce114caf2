"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The layouts of a host's pages are merged into one tree, where each node represents the elements
with the same DOM path. Content repeated across a site carries no information, so node importance
is based on the entropy of its child layouts (presentation) and of its text (content). A node's
text is removed from every page when both the text and the node's subtree have low importance.

Entropy is unreliable for single-page hosts, rotating ads and reader comments. Each node's
importance is therefore weighted by markup hints and by its fraction of non-link text.

The tree is a table with a row per node, built by aggregation, so no host has to fit into a task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from recgraph.llm.batches import rebatch_by_size, map_batches
from recgraph.llm.frames import read_table, materialize_and_release_shuffle
from recgraph.llm.page_layout import Element, parse_layout
from recgraph.operators.joins import lookup
from recgraph.scratch import materialize_and_measure

BATCH_BYTES = 8 << 20

# With l styles, a node's text and children get weight ATTENUATION ** l; presentation gets the rest.
ATTENUATION = 0.9

# Content must exceed this fraction of its host's maximum content importance to be kept.
NOISE_THRESHOLD_RATIO = 0.5

# Weight of elements outside the declared main content, if that holds over FAIR_PART of the text.
OUTSIDE_MAIN = 0.3
FAIR_PART = 0.25

# Broadcast up to this many noisy nodes to every task. Above that, fall back to a join.
MAX_BROADCAST_NODES = 500_000

NODE_STATS_SCHEMA = (
    "node long, path array<long>, pages long, weight double, share double, text_pages long, "
    "text_weight double, text_share double, styles map<long, long>, blocks map<long, long>"
)


@dataclass
class NodeStats:
    """Partial aggregates for one node over a batch of pages.

    An element's children and its own text each get an equal ``share`` of the element.
    """

    node: int
    path: list[int]
    pages: int = 0
    weight: float = 0.0
    share: float = 0.0
    text_pages: int = 0
    text_weight: float = 0.0
    text_share: float = 0.0
    styles: Counter = field(default_factory=Counter)
    blocks: Counter = field(default_factory=Counter)


def build_style_trees(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Build a style tree for each host, returning one row per ``node`` with its tree's ``root``.

    ``presentation``, ``content`` (null without text) and the subtree's ``importance`` range from
    0 to 1. ``pages`` is the number of pages containing the node.
    """
    schema = to_arrow_schema(StructType.fromDDL(NODE_STATS_SCHEMA))

    def aggregate_node_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES, "html"):
            node_stats: dict[int, NodeStats] = {}
            for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
                _accumulate_page_stats(node_stats, site, html)
            yield pa.RecordBatch.from_pylist(
                [vars(stats) for stats in node_stats.values()], schema
            )

    partial_stats = materialize_and_release_shuffle(
        map_batches(
            _select_site_and_html(pages, url_column, html_column),
            aggregate_node_stats,
            NODE_STATS_SCHEMA,
        )
    )
    return _with_branch_importance(
        materialize_and_release_shuffle(_compute_node_entropies(partial_stats))
    )


def find_noisy_nodes(
    trees: DataFrame, threshold_ratio: float = NOISE_THRESHOLD_RATIO
) -> DataFrame:
    """Return nodes whose content and subtree importance are at or below their host's threshold."""
    text_nodes = materialize_and_release_shuffle(
        trees.where(F.col("content").isNotNull())
    )
    max_content = text_nodes.groupBy("root").agg(F.max("content").alias("best"))
    is_noisy = F.greatest("content", "importance") <= threshold_ratio * F.col("best")
    return lookup(text_nodes, max_content, ["root"]).where(is_noisy).select("node")


def extract_text(
    pages: DataFrame,
    noisy_nodes: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    max_sent_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each page's id, URL and main ``text`` (its non-noisy blocks joined by spaces).

    ``noisy_nodes`` is the output of ``find_noisy_nodes``; by default it is computed from ``pages``.

    Null HTML is treated as empty, malformed HTML is parsed best-effort, and long pages are not
    truncated. A page without a host is treated as its own site. Null ids and duplicate rows are
    preserved. If every block is noisy, the main content declared by the markup is used instead.
    Other columns are ignored. Empty input returns no rows.
    """
    noisy_nodes = (
        find_noisy_nodes(build_style_trees(pages, url_column, html_column))
        if noisy_nodes is None
        else noisy_nodes
    )
    noisy_nodes, metrics = materialize_and_measure(noisy_nodes, nodes=F.count("*"))
    page = F.struct(id_column, url_column).alias("page")
    site_pages = _select_site_and_html(pages, url_column, html_column, page)
    if metrics["nodes"] <= max_sent_nodes:
        broadcast_nodes = noisy_nodes.toArrow()["node"].to_numpy()
        site_pages = site_pages.withColumn("noise", F.lit(None).cast("array<long>"))
    else:
        broadcast_nodes = noisy_nodes.limit(0).toArrow()["node"].to_numpy()
        site_pages = _join_noisy_nodes(site_pages, noisy_nodes)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broadcast_ids = set(broadcast_nodes.tolist())
        for batch in rebatch_by_size(batches, BATCH_BYTES, "html"):
            rows = zip(*batch.select(["site", "html", "noise"]).to_pydict().values())
            texts = [
                _extract_main_text(
                    site, html, set(joined_ids) if joined_ids else broadcast_ids
                )
                for site, html, joined_ids in rows
            ]
            yield pa.record_batch(
                {"page": batch["page"], "text": pa.array(texts, pa.string())}
            )

    schema = site_pages.select("page").schema.add("text", "string")
    return map_batches(site_pages, extract_batches, schema).select("page.*", "text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _select_site_and_html(
    pages: DataFrame, url_column: str, html_column: str, *extra_columns: Column
) -> DataFrame:
    html = F.coalesce(F.col(html_column), F.lit(""))
    host = F.regexp_extract(
        F.lower(url_column), r"^\s*(?:[a-z+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    site = F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64(html))
    return pages.select(*extra_columns, site.alias("site"), html.alias("html"))


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _assign_node_ids(site: int, elements: list[Element]) -> dict[Element, int]:
    """Hash each element's parent id, label and position among matching siblings into a node id."""
    node_ids = {elements[0]: site}
    sibling_counts = Counter()
    for element in elements[1:]:
        kind = f"{element.label} {element.furniture}"
        sibling_counts[element.parent, kind] += 1
        node_ids[element] = _hash(
            f"{kind} {sibling_counts[element.parent, kind]}", node_ids[element.parent]
        )
    return node_ids


def _extract_main_text(site: int, html: str, noisy_ids: set[int]) -> str:
    elements, blocks = parse_layout(html)
    node_ids = _assign_node_ids(site, elements)
    content_blocks = [
        text for element, text in blocks if node_ids[element] not in noisy_ids
    ]
    # Fall back to the markup: an article duplicated in its own layout scores as boilerplate.
    return " ".join(
        content_blocks
        or (text for element, text in blocks if element.main and not element.furniture)
    )


def _accumulate_page_stats(
    node_stats: dict[int, NodeStats], site: int, html: str
) -> None:
    elements, blocks = parse_layout(html)
    node_ids = _assign_node_ids(site, elements)
    block_hashes = defaultdict(set)
    unlinked_chars = Counter()
    for element, text in blocks:
        block_hashes[element].add(_hash(text))
    for element in block_hashes:
        unlinked_chars[element.main] += (
            0 if element.furniture else max(element.characters - element.linked, 0)
        )
    outside_weight = (
        OUTSIDE_MAIN
        if unlinked_chars[True] > FAIR_PART * unlinked_chars.total()
        else 1.0
    )

    for element, node_id in node_ids.items():
        parent = element.parent
        if node_id not in node_stats:
            node_stats[node_id] = NodeStats(
                node_id,
                [*(node_stats[node_ids[parent]].path if parent else ()), node_id],
            )
        stats = node_stats[node_id]
        weight = 0.0 if element.furniture else 1.0 if element.main else outside_weight
        stats.pages += 1
        stats.weight += weight
        stats.share += (
            1 / (len(parent.children) + (parent in block_hashes)) if parent else 1
        )
        stats.styles[_hash(",".join(child.label for child in element.children))] += 1
        if element in block_hashes:
            stats.text_pages += 1
            stats.text_weight += weight * max(
                1 - element.linked / element.characters, 0
            )
            stats.text_share += 1 / (len(element.children) + 1)
            stats.blocks.update(block_hashes[element])


def _compute_node_entropies(partial_stats: DataFrame) -> DataFrame:
    """Compute each node's presentation and content importance.

    Presentation is the entropy of the node's styles across pages. Content is one minus the mean
    entropy of its distinct text blocks across pages. Both are normalized to at most 1.
    """
    count = F.col("count")
    pages = F.col("pages")
    text_pages = F.col("text_pages")

    def group_feature_counts(map_column: str) -> DataFrame:
        by_feature = partial_stats.select("node", F.explode(map_column)).groupBy(
            "node", "key"
        )
        return by_feature.agg(F.sum("value").alias("count")).groupBy("node")

    sum_columns = (
        "pages",
        "weight",
        "share",
        "text_pages",
        "text_weight",
        "text_share",
    )
    nodes = partial_stats.groupBy("node", "path").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    styles = group_feature_counts("styles").agg(
        F.count("*").alias("styles"), F.sum(count * F.log(count)).alias("sameness")
    )
    blocks = group_feature_counts("blocks").agg(F.avg(F.log(count)).alias("spread"))
    style_entropy = (F.log(pages) - F.col("sameness") / pages) / F.log(pages + 1)
    content_score = 1 - F.col("spread") / F.log(text_pages + 1)
    return (
        nodes.join(styles, "node")
        .join(blocks, "node", "left")
        .select(
            *("node", "path", "pages", "share", "text_share"),
            F.pow(F.lit(ATTENUATION), "styles").alias("from_below"),
            (F.greatest(style_entropy, F.lit(0.0)) * F.col("weight") / pages).alias(
                "presentation"
            ),
            F.when(
                text_pages > 0, content_score * F.col("text_weight") / text_pages
            ).alias("content"),
        )
    )


def _with_branch_importance(nodes: DataFrame) -> DataFrame:
    """Combine each node's presentation score with the mean importance of its text and children.

    The recursion is unrolled: each node's contribution is propagated to all its ancestors, scaled
    by the product of the shares along the path, so the number of shuffles is independent of depth.
    """
    share_weight = F.col("from_below") / F.col("pages")
    local_score = (1 - F.col("from_below")) * F.col("presentation")
    local_score += (
        share_weight * F.col("text_share") * F.coalesce("content", F.lit(0.0))
    )
    exploded_paths = nodes.select(
        F.col("node").alias("origin"),
        local_score.alias("own"),
        F.posexplode("path").alias("depth", "node"),
    )
    log_weights = nodes.select(
        "node", F.log("share").alias("out"), F.log(share_weight + 1e-300).alias("in")
    )
    ancestor_window = Window.partitionBy("origin").orderBy(F.desc("depth"))
    weighted_paths = lookup(exploded_paths, log_weights, ["node"], "inner").withColumn(
        "step", F.coalesce(F.lag("out").over(ancestor_window) + F.col("in"), F.lit(0.0))
    )
    contributions = weighted_paths.withColumn(
        "part", F.col("own") * F.exp(F.sum("step").over(ancestor_window))
    )
    branch_scores = contributions.groupBy("node").agg(F.sum("part").alias("importance"))
    return nodes.join(branch_scores, "node").select(
        F.col("path")[0].alias("root"),
        "node",
        "pages",
        "presentation",
        "content",
        "importance",
    )


def _join_noisy_nodes(site_pages: DataFrame, noisy_nodes: DataFrame) -> DataFrame:
    """Add each page's noisy node ids using joins instead of collecting them to the driver."""

    def list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES, "html"):
            node_ids = [
                list(_assign_node_ids(site, parse_layout(html)[0]).values())
                for site, html in zip(
                    batch["site"].to_pylist(), batch["html"].to_pylist()
                )
            ]
            yield pa.record_batch({"row": batch["row"], "nodes": node_ids})

    keyed_pages = site_pages.withColumn("row", F.xxhash64("page", "html"))
    page_nodes = map_batches(keyed_pages, list_nodes, "row long, nodes array<long>")
    matched_nodes = lookup(
        page_nodes.select("row", F.explode("nodes").alias("node")),
        noisy_nodes,
        ["node"],
        "inner",
    )
    return keyed_pages.join(
        matched_nodes.groupBy("row").agg(F.collect_set("node").alias("noise")),
        "row",
        "left",
    )
