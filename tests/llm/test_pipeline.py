from __future__ import annotations

import random

import corpus_pipeline
from playmart.llm.tables import SCHEMAS
from playmart.storage.scratch import materialize
from tests.llm.texts import apply_random_edits, generate_words, with_conflicting_columns
from tests.support import read_rows


def test_each_stage_drops_only_its_target_rows(spark, large_tables):
    rng = random.Random(1)
    clean_words = generate_words(rng, 300)
    other_words = generate_words(rng, 200_000)
    benchmark_text = read_rows(large_tables, "benchmark")[0]["text"]
    # The insults are synthetic test data.
    texts = [
        clean_words,
        clean_words,
        apply_random_edits(rng, clean_words, 1),
        [*other_words[:50], "you stupid worthless idiot"],
        [*other_words[:9], benchmark_text],
    ]
    rows = list(enumerate([*map(" ".join, [*texts, other_words]), None, ""]))
    rows = [(*row, None, None, None) for row in [*rows, rows[5], (None, "no id")]]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"]),
        "score",
        "digest",
        "spans",
        "row",
        "ids",
    )

    expected_ids_by_stage = [
        [0, 1, 2, 4, 5, 5, 6, 7],
        [1, 2, 4, 5, 7],
        [1, 4, 5, 7],
        [1, 5, 7],
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(filters, expected_ids_by_stage, strict=True):
        result = materialize(stage(spark, docs, large_tables))
        assert result.dtypes == docs.dtypes and set(result.collect()) <= set(
            docs.collect()
        )
        assert [
            row.doc_id for row in result.select("doc_id").orderBy("doc_id").collect()
        ] == [None, *expected_ids]
        docs = result
    assert {row.doc_id for row in pack(spark, docs, large_tables).collect()} == {
        None,
        *expected_ids_by_stage[-1],
    }


def test_end_to_end_run_fully_packs_most_documents(spark, tables):
    sequences = corpus_pipeline.run(spark, tables)
    packed = sequences.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in packed)
    assert 0.6 < len(packed) / len(read_rows(tables, "documents")) < 0.9


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
