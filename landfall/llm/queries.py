"""Queries that run the LLM data operators with production settings on an input directory.

Each query takes a SparkSession and the input directory. Functions that take a documents DataFrame
are also used by the corpus pipeline on the output of upstream stages.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
)

from landfall.llm import curriculum, language_model, main_text, quality
from landfall.llm.frames import words
from landfall.llm.near_duplicates import near_duplicate_groups
from landfall.llm.odd_sketches import MinHash
from landfall.llm.packing import pack_pieces
from landfall.llm.prefix_forest import nearest_by_cosine
from landfall.llm.repeated_passages import remove_repeated_passages
from landfall.llm.token_pieces import tokenize_into_pieces
from landfall.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls, url_path
from landfall.session import materialize

# File names relative to the directory set in the TOKENIZER_DIR environment variable.
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
LATTICE_VOCABULARY_FILE = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 4096
END_ID = 1

# Source weights at the start and end of training. They average 5, 2 and 1, and diverge over time.
WEIGHT_SCHEDULES = ((4, 6), (2.5, 1.5), (1.5, 0.5))

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def evaluate_quality_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate document quality against a trusted subset selected using `labels`."""
    log_ratios = quality.fit_log_ratios(
        quality.select_trusted_documents(docs, labels), docs
    )
    return quality.evaluate_quality(docs, log_ratios)


def with_size(docs: DataFrame) -> DataFrame:
    """Add a `size` column with each document's word count."""
    return docs.withColumn("size", size(words("text")).cast("bigint"))


def plan_mix(sized_docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized data mix, assigning weight schedules to sources round-robin."""
    return curriculum.plan_curriculum(
        sized_docs,
        curriculum.assign_schedules_round_robin(sized_docs, WEIGHT_SCHEDULES),
    )


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence."""
    return tokenize_into_pieces(
        docs, _tokenizer_file(PACKING_TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = sequence_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 20% holdout."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", is_held_out)
    vocabulary = language_model.read_vocabulary(
        _tokenizer_file(LATTICE_VOCABULARY_FILE)
    )
    model = language_model.fit_language_model(docs.filter("NOT held_out"), vocabulary)
    return language_model.score_documents(docs, model).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors, vectors.filter("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its position in the training order."""
    sized_docs = with_size(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size"
    )
    training_order = curriculum.training_order(
        plan_mix(materialize(sized_docs)), keep_unused=True
    )
    return training_order.filter("epoch IS NULL OR epoch = 0").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to its path template.

    A page whose path ends in a document id inherits that document's labels, and is labelled bad if
    the document is toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(?:/|\.html?)?$", 1).try_cast(
        "bigint"
    )
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    labels = materialize(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    )
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    return classify_urls(pages, labelled_pages, URL_RULES).drop("url")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the kept words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality_with_labels(
        docs, read_table(spark, data_dir, "labels")
    ).drop("text")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups using a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    labelled_blocks = main_text.hand_labelled_blocks(spark).union(
        main_text.markup_labelled_blocks(pages)
    )
    texts = main_text.extract_main_text(
        pages, main_text.fit_block_tree(labelled_blocks)
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
