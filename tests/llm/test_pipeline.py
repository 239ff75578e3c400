from collections import Counter

import corpus_pipeline
from landfall.llm.queries import read_table
from landfall.session import materialize_to_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    write_tables,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {n: generate_text(150, n, vocabulary=300) for n in range(60)}
    passage = generate_text(55, seed=100, vocabulary=300)
    texts |= {60: texts[0], 61: f"{texts[1]} w1", 62: texts[2].replace(" ", " ### ")}
    texts |= {
        n: f"{generate_text(100, n, vocabulary=300)}\n{passage}" for n in (63, 64)
    }
    texts |= {
        65: generate_text(6000, seed=65, vocabulary=300),
        None: generate_text(80, seed=66, vocabulary=300),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 70))
    rows = [
        (n, text, None, ("a", "b", None)[(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    input_dir = write_tables(
        tmp_path, documents=rows + rows[5:6], labels=[(n, 1, 0) for n in range(40)]
    )

    docs = add_conflicting_columns(
        read_table(spark, input_dir, "documents"), "kept", "size", "n_words"
    )
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_files(stage(spark, docs, input_dir))
        outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, packed = outputs

    assert {row.doc_id for row in filtered} == {*range(62), 63, 64, 65, None}
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(60), 63, 64, 65, None]
    )
    texts[64] = texts[64].removesuffix(passage)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text)) for row in trimmed
    )
    assert len(trimmed) == len(deduplicated) and {row[-5:] for row in mixed} == {
        ("mine",) * 5
    }
    doc_counts = Counter(row.doc_id for row in mixed)
    assert max(doc_counts.values()) == 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == doc_counts


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
