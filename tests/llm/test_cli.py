from __future__ import annotations

import pytest

from playmart.llm.cli import JOBS, main
from tests.support import read_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_complete_output(spark, tables, tmp_path):
    main(["conversation_segments", tables, f"--output={tmp_path}/segments"])
    segments = spark.read.parquet(f"{tmp_path}/segments")
    turns = read_rows(tables, "conversations")
    assert segments.count() == 3 * len(turns)
    assert segments.filter("loss").count() == sum(
        turn["role"] == "assistant" for turn in turns
    )
