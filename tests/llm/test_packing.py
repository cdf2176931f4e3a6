from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmart.llm import jobs
from playmart.llm.packing import tokenize_into_pieces, bucket_sequences, write_buckets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import read_rows

END = 2


def vocabulary(name: str = "word_bpe_49k") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_pieces_follow_binary_decomposition_and_reconstruct_documents(
    spark, name, by_word
):
    tokenizer_edge_cases = [
        "a<|endoftext|>b <|startoftext|>",
        "é ́x ΟΔΟΣ İ it's 'll   \x1c 12",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        " ".join(generate_words(random.Random(1), 100_000)),
    ]
    tokenizer = Tokenizer.from_file(vocabulary(name))
    pieces_by_doc = defaultdict(list)
    docs = with_conflicting_columns(documents(spark, texts), "ids", "start")
    for piece in sorted(
        tokenize_into_pieces(docs, vocabulary(name), END, 256, by_word).collect()
    ):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in enumerate(texts):
        token_ids, pieces = encode_text(tokenizer, text), pieces_by_doc[doc_id]
        remainder_lengths = [
            1 << bit for bit in reversed(range(8)) if len(token_ids) >> bit & 1
        ]
        assert [piece.length for piece in pieces] == [256] * (
            len(token_ids) // 256
        ) + remainder_lengths
        assert (
            np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
            == token_ids
        )
        assert [piece.start for piece in pieces] == np.cumsum(
            [0, *(piece.length for piece in pieces[:-1])]
        ).tolist()
        assert {piece.doc_tokens for piece in pieces} == {len(token_ids)}


def test_buckets_have_contiguous_sequence_ids_regardless_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(2)
    docs = documents(
        spark, [" ".join(generate_words(rng, length)) for length in range(60)]
    )
    first, second = (
        bucket_sequences(
            tokenize_into_pieces(docs.repartition(n), vocabulary(), END, 64)
        )
        for n in (1, 5)
    )
    rows = sorted(first.collect())
    assert rows == sorted(second.collect())
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )

    write_buckets(first, str(tmp_path / "buckets"))
    assert {
        len(row.ids)
        for row in spark.read.parquet(str(tmp_path / "buckets/length=16")).collect()
    } == {4 * 16}


def test_packs_rows_with_duplicate_or_null_ids(spark):
    docs = make_docs_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    assert sorted(
        row.sequence_id
        for row in bucket_sequences(jobs.training_pieces(docs)).collect()
    ) == [0, 1, 2]
    assert (
        bucket_sequences(jobs.training_pieces(make_docs_df(spark, []))).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_into_pieces(docs, vocabulary(), END, 100)


def test_job_packs_every_token_once_without_padding(spark, tables):
    tokenizer = Tokenizer.from_file(vocabulary())
    tokens_by_doc = {
        row["doc_id"]: np.array(encode_text(tokenizer, row["text"]), "<u4")
        for row in read_rows(tables, "documents")
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(jobs.pack_documents(spark, tables).collect()):
        assert (
            piece.length.bit_count() == 1 and piece.length <= 4096 and piece.offset == 0
        )
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
