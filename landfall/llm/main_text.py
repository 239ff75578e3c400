"""Extract a page's main text using shallow text features (Kohlschütter et al., WSDM 2010).

Each page is parsed into a flat list of blocks. A decision tree classifies each block as content or
boilerplate from its markup and the word counts and link densities of it and its two neighbours.
Each labelled block is also used with its markup masked, to handle pages without semantic markup.

Only HTML parsing runs in Python. The tree is fitted by MLlib and applied as a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyarrow import csv
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from landfall.llm.arrays import slice_batches
from landfall.llm.frames import (
    bounded_sample,
    with_non_inlined_column,
    unwrap_columns,
    wrap_columns,
)
from landfall.llm.html_blocks import text_blocks
from landfall.schemas import DOUBLE, LONG, TEXT, columns
from landfall.session import materialize, new_scratch_path

# Sample weight of a hand-labelled block, relative to one labelled from its page's markup.
HAND_LABEL_WEIGHT = 10.0
# Weight examples with markup above their masked copies, so the tree splits on markup first.
VISIBLE_MARKUP_WEIGHT = 4.0

_BLOCKS_TYPE = ArrayType(
    columns(text=TEXT, words=LONG, link_density=DOUBLE, heading=LONG, markup=LONG)
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are booleans: True means the block is content."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Add `text`: the `html` blocks that `tree` classifies as content, separated by blank lines.

    Null, empty and content-free pages get empty text. Malformed HTML is parsed on a best-effort
    basis. Rows are processed independently. Other columns are preserved, but `text` is replaced.
    """
    content_blocks = F.filter(
        "blocks", lambda _, index: _tree_to_expression(tree, _block_features(index))
    )
    return unwrap_columns(
        _with_html_blocks(pages).withColumn(
            "text", array_join(content_blocks.text, "\n\n")
        ),
        "text",
    )


def hand_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load training rows from `labelled_blocks.csv`, a set of synthetic pages in common layouts."""
    with (files(__package__) / "labelled_blocks.csv").open("rb") as file:
        rows = csv.read_csv(file)
    rows = spark.createDataFrame(rows.append_column("line", pa.array(range(len(rows)))))
    link_density = (col("linked_words") / col("words")).alias("link_density")
    block = struct("line", "words", link_density, "heading", "markup", "content")
    pages = rows.groupBy("page").agg(sort_array(collect_list(block)).alias("blocks"))
    return _training_rows(pages, col("block.content") == 1, HAND_LABEL_WEIGHT)


def markup_labelled_blocks(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """Build training rows from up to `max_pages` pages, deriving labels from semantic markup.

    Pages are sampled by `page_id`. Link-heavy blocks inside the content are left unlabelled.
    """
    markup = col("block.markup")
    is_prose = col("block.link_density") < 0.5
    is_content = when(markup < 0, False).when((markup > 0) & is_prose, True)
    return _training_rows(
        _with_html_blocks(bounded_sample(pages, "page_id", max_pages)), is_content, 1.0
    )


def fit_block_tree(training_df: DataFrame, max_depth: int = 7) -> SplitNode | bool:
    """Fit a tree on `features`, `content` and `weight`. Empty input returns True (keep all)."""
    vectorized = training_df.withColumn("features", array_to_vector("features"))
    rows = materialize(vectorized.hint("rebalance"))
    if rows.isEmpty():
        return True
    classifier = DecisionTreeClassifier(
        labelCol="content", weightCol="weight", maxDepth=max_depth, maxBins=128, seed=0
    )
    # Saving the model is the only public way to access an MLlib tree's nodes.
    path = new_scratch_path(rows.sparkSession)
    classifier.fit(rows).save(path)
    nodes = {
        node.id: node
        for node in rows.sparkSession.read.parquet(f"{path}/data").collect()
    }

    def build_subtree(node) -> SplitNode | bool:
        if node.leftChild < 0:
            return bool(node.prediction)
        children = build_subtree(nodes[node.leftChild]), build_subtree(
            nodes[node.rightChild]
        )
        return SplitNode(
            node.split.featureIndex, node.split.leftCategoriesOrThreshold[0], *children
        )

    return build_subtree(nodes[0])


def _with_html_blocks(pages: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(_BLOCKS_TYPE)

    @arrow_udf(_BLOCKS_TYPE)
    def parse_blocks(html: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"html": html})], "html")
        chunks = (
            pa.array(map(text_blocks, batch["html"].to_pylist()), arrow_type)
            for batch in batches
        )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return with_non_inlined_column(
        wrap_columns(pages, html=col("html")), "blocks", parse_blocks("html")
    )


def _block_features(index: Column) -> list[Column]:
    """Return the features of the block at `index` in `blocks`, zero-filling missing neighbours."""
    context = [get("blocks", index + offset) for offset in (0, -1, 1)]
    text_features = (
        zeroifnull(block[name])
        for block in context
        for name in ("words", "link_density")
    )
    return [context[0].markup, context[0].heading, *text_features]


def _training_rows(pages: DataFrame, is_content: Column, weight: float) -> DataFrame:
    markup, *other_features = _block_features(col("place"))

    def build_example(markup: Column, weight: float) -> Column:
        features = array(markup, *other_features).cast("array<double>")
        return struct(features.alias("features"), lit(weight).alias("weight"))

    examples = array(
        build_example(markup, weight * VISIBLE_MARKUP_WEIGHT),
        build_example(lit(0), weight),
    )
    blocks = pages.select("blocks", posexplode("blocks").alias("place", "block"))
    return blocks.where(is_content.isNotNull()).select(
        inline(examples), is_content.cast("double").alias("content")
    )


def _tree_to_expression(tree: SplitNode | bool, features: list[Column]) -> Column:
    if not isinstance(tree, SplitNode):
        return lit(tree)
    condition = features[tree.feature] <= tree.threshold
    return when(condition, _tree_to_expression(tree.at_most, features)).otherwise(
        _tree_to_expression(tree.above, features)
    )
