"""Test the corpus CLI commands."""

from __future__ import annotations

import pytest

from martworks.cli import main
from martworks.llm.__main__ import COMMANDS
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents


@pytest.mark.parametrize("command", COMMANDS)
def test_command_reports_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        main([command], COMMANDS)
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_mix_command_applies_source_weights(spark, tmp_path):
    documents(
        spark, [(1, "a", "web"), (2, "b", "books"), (3, "c d", "spam")]
    ).write.parquet(f"{tmp_path}/in")
    options = [
        f"--documents={tmp_path}/in",
        f"--output={tmp_path}/out",
        '--weights={"web": 0.5, "books": 1}',
    ]
    main(["mix", *options, "--share=0.75"], COMMANDS)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id"), [(1,), (2,), (2,)]
    )
