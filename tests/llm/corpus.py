"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import assert_same_rows

ID, TEXT = pa.int64(), pa.string()
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": ID,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": ID,
    },
    "labels": {"doc_id": ID, "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
    "conversations": {"conv_id": ID, "turn": ID, "role": TEXT, "text": TEXT},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï code İ 😀 é \x00 \x1c\x85",
    " A\tb\n\nC ",
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def to_arrow(table_name: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table_name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[table_name]),
    )


def table(spark, table_name: str, rows):
    return spark.createDataFrame(to_arrow(table_name, rows)).coalesce(3)


def add_conflicting_columns(df, *column_names: str):
    """Add string columns whose names collide with an operator's, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "row", "a.b"))
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(TABLE_SCHEMAS[table_name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_tokenizer_path(file_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def assert_rows_match_sql(result_df, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's rows on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert_same_rows(
            result_df.select(*expected.columns).collect(), expected.fetchall()
        )
