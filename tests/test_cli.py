"""Tests for the command-line interface."""

import pytest

from playtally.cli import main
from playtally.registry import discover_queries
from playtally.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.rows import DAY, values


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_job_accepts_parameters_as_options(spark, tiny_dir, tmp_path):
    dir_options = ["--data-dir", tiny_dir, "--output-dir", str(tmp_path)]
    main(
        [
            "publish-churn",
            *dir_options,
            "--process-date",
            "2022-08-07",
            "--table",
            "nightly_churn",
        ]
    )
    assert set(values(spark.table("nightly_churn"), "date_to_process")) == {DAY}


def test_result_is_printed_when_not_saved(spark, empty_dir, capsys):
    main(["check-tables", "--data-dir", empty_dir])
    assert "|account_activity|0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "result"),
    [
        (["upsert-profiles"], "account_profile_upsert"),
        (["upsert-sessions"], "session_merge"),
        (["stream", "--name", "stream_game_dau"], "stream_game_dau"),
    ],
)
def test_upsert_and_stream_commands_match_sql(
    spark, tiny_dir, tmp_path, command, result
):
    save_path = str(tmp_path / "saved")
    output_dir = str(tmp_path / "out")
    main(
        [
            *command,
            "--data-dir",
            tiny_dir,
            "--output-dir",
            output_dir,
            "--save",
            save_path,
        ]
    )
    assert (
        assert_matches_sql(
            spark.read.parquet(save_path), tiny_dir, build_statement(result)
        )
        > 0
    )


def test_sql_command_exposes_stages_and_process_date(spark, tiny_dir, tmp_path):
    query = (
        "SELECT DISTINCT activity_dt FROM item_usage WHERE activity_dt = :process_date"
    )
    save_path = str(tmp_path / "answer")
    options = ["--text", query, "--process-date", str(DAY), "--save", save_path]
    main(["sql", "--data-dir", tiny_dir, *options])
    assert values(spark.read.parquet(save_path), "activity_dt") == [DAY]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["query", "--name", "nothing"], "no query named nothing"),
        (
            ["stream", "--name", "game_dau", "--output-dir", "unused"],
            "not a streaming query",
        ),
    ],
)
def test_invalid_query_name_exits_with_message(spark, tiny_dir, command, message):
    with pytest.raises(SystemExit, match=message):
        main([*command, "--data-dir", tiny_dir])
