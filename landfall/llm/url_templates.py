"""Filter URLs using explicit rules and path templates learned from labelled URLs.

The paths of a host form a tree of segments, which is generalised in three steps:

1. Replace variable parts with wildcards: `{n}` for digits, `{id}` for a long hexadecimal id, and
   `*` for a segment that is rare among the host's URLs at that depth.
2. Mark a branch as significant if its bad-label rate differs significantly from its siblings'.
   Merge the other siblings into `*`, except on paths that lead to a deeper significant branch.
3. Compute each template's purity: its bad-label rate, smoothed towards the global rate.

All levels of all trees are processed together as rows, so deep paths and large hosts neither add
passes nor skew the work onto a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    ifnull,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from landfall.llm.frames import lower_ascii, unwrap_columns, wrap_columns
from landfall.operators.joins import join_lookup
from landfall.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?<![^/])(?=[^/.]*[0-9])(?=[^/.]*[a-fA-F])[0-9a-fA-F-]{12,}(?![^/.])"
)
_WILDCARD = "*"
_SHAPE_KEYS = ["host", "shape"]


class Rule(NamedTuple):
    """An allow or block rule for a `path` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[Rule] = (),
    min_support: int = 3,
    significance: float = 3.0,
    prior_labels: float = 5.0,
    max_purity: float = 0.5,
) -> DataFrame:
    """Classify each page's `url`, training on `labelled_urls` (`url` and boolean `bad` columns).

    Adds `host`, `path`, the longest matching `rule` (the first on a tie), the `verdict`, and the
    page's `template` with its `purity`. If no rule matches, a page is blocked when its template has
    labels and a purity above `max_purity`. A segment needs `min_support` URLs to stay literal,
    `significance` is a z-score threshold, and `prior_labels` is the pseudo-count given to the
    global bad-label rate when smoothing.

    A URL that is null or lacks `://` has an empty host and path. Null labels are ignored, and
    duplicate rows are each counted. Other columns are preserved unless their names collide with an
    output column.
    """
    unlabelled_urls = pages.select("url", lit(None).cast("boolean").alias("bad"))
    shapes = materialize(
        _with_url_parts(unlabelled_urls.union(labelled_urls.select("url", "bad")))
        .groupBy(_SHAPE_KEYS)
        .agg(
            count("*").alias("urls"),
            count("bad").alias("labels"),
            count_if("bad").alias("bad"),
        )
    )
    templated_shapes = _merge_branches(
        _generalise_rare_segments(shapes, min_support), significance
    )

    global_bad_rate = (
        shapes.agg(try_divide(F.sum("bad"), F.sum("labels"))).first()[0] or 0.0
    )
    purity = try_divide(
        F.sum("bad") + prior_labels * global_bad_rate, F.sum("labels") + prior_labels
    )
    templates = templated_shapes.groupBy("host", "template").agg(
        purity.alias("purity"),
        ((F.sum("labels") > 0) & (purity > max_purity)).alias("rejected"),
    )
    template_lookup = templated_shapes.select(*_SHAPE_KEYS, "template")
    template_lookup = materialize(
        join_lookup(template_lookup, materialize(templates), ["host", "template"])
    )

    enriched_pages = join_lookup(
        _with_url_parts(wrap_columns(pages, url=col("url"))),
        template_lookup,
        _SHAPE_KEYS,
    )
    rule = _match_longest_rule(rules)
    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    classified_pages = enriched_pages.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule.verdict, template_verdict)}
    )
    return unwrap_columns(
        classified_pages, "host", "path", "rule", "verdict", "template", "purity"
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return ifnull(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add `host`, `path` and `shape`, the normalised path with wildcards for numbers and hex ids."""
    host = lower_ascii(
        ifnull(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1), lit(""))
    )
    shape = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    normalised_shape = array_join(array_remove(split(shape, "/"), ""), "/")
    return df.withColumns({"host": host, "path": url_path("url")}).withColumn(
        "shape", normalised_shape
    )


def _generalise_rare_segments(shapes: DataFrame, min_support: int) -> DataFrame:
    """Add each shape's `segments`, replacing those below `min_support` with wildcards."""
    segments = shapes.select(
        _shape_id(),
        "host",
        "urls",
        posexplode(split("shape", "/")).alias("depth", "segment"),
    )
    segment_keys = ["host", "depth", "segment"]
    segment_support = segments.groupBy(segment_keys).agg(
        (F.sum("urls") >= min_support).alias("common")
    )
    flagged_segments = join_lookup(
        segments, materialize(segment_support.filter("common")), segment_keys
    )
    segment = when(col("common"), col("segment")).otherwise(_WILDCARD)
    paths = flagged_segments.groupBy("shape_id").agg(
        _collect_by_depth(segment).alias("segments")
    )
    return materialize(shapes.select("*", _shape_id()).join(paths, "shape_id"))


def _merge_branches(shapes: DataFrame, significance: float) -> DataFrame:
    """Add each shape's `template`, merging statistically similar sibling branches into wildcards."""

    def hash_path_prefix(depth: Column) -> Column:
        return xxhash64("host", depth, F.slice("segments", 1, depth))

    edges = shapes.select("*", posexplode("segments").alias("depth", "segment")).select(
        "shape_id",
        "labels",
        "bad",
        "depth",
        hash_path_prefix(col("depth")).alias("parent"),
        hash_path_prefix(col("depth") + 1).alias("node"),
    )
    edges_by_shape = join_lookup(
        edges, _compare_with_siblings(edges, significance), ["node"]
    ).groupBy("shape_id")
    paths = edges_by_shape.agg(
        _collect_by_depth(col("has_siblings")).alias("merges"),
        F.max(when(col("stands_out"), col("depth")).otherwise(-1)).alias(
            "last_literal"
        ),
    )

    def render_segment(segment: Column, depth: Column) -> Column:
        should_merge = col("merges")[depth] & (depth > col("last_literal"))
        return concat(lit("/"), when(should_merge, _WILDCARD).otherwise(segment))

    template = array_join(transform("segments", render_segment), "").alias("template")
    return materialize(
        shapes.join(paths, "shape_id").select(*_SHAPE_KEYS, "labels", "bad", template)
    )


def _compare_with_siblings(edges: DataFrame, significance: float) -> DataFrame:
    """Run a two-proportion z-test of each node's bad-label rate against its pooled siblings."""
    n_labels, n_bad = col("labels"), col("bad")
    nodes = materialize(
        edges.groupBy("parent", "node").agg(
            F.sum(n_labels).alias("labels"), F.sum(n_bad).alias("bad")
        )
    )
    parent_stats = nodes.groupBy("parent").agg(
        count("*").alias("children"),
        F.sum(n_labels).alias("all_labels"),
        try_divide(F.sum(n_bad), F.sum(n_labels)).alias("share"),
    )
    pooled_rate = col("share")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_labels
        * (1 - try_divide(n_labels, "all_labels"))
    )
    is_significant = (variance > 0) & (
        (n_bad - n_labels * pooled_rate) ** 2 > significance**2 * variance
    )
    return join_lookup(nodes, materialize(parent_stats), ["parent"]).select(
        "node",
        is_significant.alias("stands_out"),
        (col("children") > 1).alias("has_siblings"),
    )


def _shape_id() -> Column:
    return unhex(md5(concat_ws("/", *_SHAPE_KEYS))).alias("shape_id")


def _collect_by_depth(value: Column) -> Column:
    return sort_array(collect_list(struct("depth", value.alias("value"))))["value"]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching `rule` and its `verdict`, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
