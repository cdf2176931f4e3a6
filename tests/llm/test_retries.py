"""Test that task retries (e.g. after executor loss) do not change counts, IDs or surrogates."""

from __future__ import annotations

import random

import pytest

from playmart.llm import exact, jobs, packing, scoring
from playmart.llm.surrogates import replace_personal_data
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, fail_first_task_attempt

OPERATORS = {
    "exact": exact.exact_duplicates,
    "scoring": scoring.score_documents,
    "packing": lambda docs: packing.bucket_sequences(jobs.training_pieces(docs)),
    "surrogates": lambda docs: replace_personal_data(docs, "key"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    rng = random.Random(1)
    # The email addresses are synthetic test data.
    texts = [
        " ".join([*generate_words(rng, 60), f"user{n}@example.org"]) for n in range(10)
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, *texts]).coalesce(2)
    assert_same_rows(operator(fail_first_task_attempt(docs)), operator(docs))
