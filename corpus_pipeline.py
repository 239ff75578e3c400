"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve their input columns. An empty corpus produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from landfall.llm import queries
from landfall.llm.curriculum import training_order
from landfall.llm.near_duplicates import drop_near_duplicates
from landfall.llm.packing import pack_pieces
from landfall.llm.repeated_passages import remove_repeated_passages
from landfall.session import materialize_to_files

_READ_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or fail the label-based quality filter."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return _restore_input_columns(
        docs,
        queries.evaluate_quality_with_labels(
            _alias_passthrough_columns(docs), labels
        ).filter("kept"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents emptied by this."""
    deduplicated = remove_repeated_passages(_alias_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _restore_input_columns(
        docs, deduplicated.withColumn("n_chars", length("text").cast("bigint"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix and return them in training order."""
    return _restore_input_columns(
        docs,
        training_order(
            queries.plan_mix(queries.with_size(_alias_passthrough_columns(docs)))
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their IDs and positions in packed sequences."""
    return pack_pieces(queries.sequence_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_files(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that a stage's output columns cannot overwrite them."""
    names = (
        name if name in _READ_COLUMNS else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
