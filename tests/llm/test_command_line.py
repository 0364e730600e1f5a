"""Tests for the corpus job CLI, using synthetic pages."""

import pytest

from tests.llm.corpus import prose, write_corpus
from tests.support import collect_sorted_tuples
from tillwise.llm import __main__ as command_line
from tillwise.llm import queries


@pytest.mark.parametrize("job", queries.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        command_line.main([job.__name__, "--help"])
    assert "--data-dir" in capsys.readouterr().out


def test_job_writes_result_and_output_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda master: spark)
    data_dir = write_corpus(
        tmp_path,
        pages=[{"page_id": page_id, "html": prose("page")} for page_id in (1, 2)],
    )
    result_path = str(tmp_path / "result")
    output_dir = tmp_path / "output"
    command_line.main(
        [
            "archived_pages",
            "--data-dir",
            data_dir,
            "--output-dir",
            str(output_dir),
            "--save-to",
            result_path,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(result_path), "page_id", "record_type"
    ) == [(1, "response"), (2, "revisit")]
    assert list(output_dir.glob("archives/version=1/*.warc.gz"))
