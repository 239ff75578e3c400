import pytest

from landfall.llm.blocks import DocumentBlocks
from landfall.llm.repeated_passages import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, table

TEXT = generate_text(40, seed=0)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr("landfall.llm.blocks.BLOCK_BYTES", 10_000)


@pytest.mark.parametrize("repeated", [(7, TEXT), (None, TEXT), (None, None)])
def test_duplicate_rows_are_distributed_across_blocks(spark, repeated):
    rows = [(n, generate_text(40, seed=n)) for n in range(1000, 1600)] + [
        repeated
    ] * 300
    blocks = DocumentBlocks.of(table(spark, "documents", rows))
    block_sizes = [size for _, size in blocks.rows.groupBy("block").count().collect()]
    assert sum(block_sizes) == len(rows) and max(block_sizes) < 100


def test_distributing_duplicate_rows_preserves_results(spark):
    rows = [(7, TEXT), (8, TEXT), (None, TEXT)] * 200
    result_df = remove_repeated_passages(table(spark, "documents", rows))
    assert_same_rows(
        result_df.select("doc_id", "n_removed").collect(),
        [(7, 0), (8, 40), (None, 0)] * 200,
    )
