import hashlib
import json

import pytest

from recordlake.cli import main
from tests.builders import SALE, dictionary_frame, notice_frame


def test_end_to_end_from_landing_file_to_published_table(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing" / "tabling_version=4"
    landing_dir.mkdir(parents=True)
    line = ",".join("" if value is None else str(value) for value in SALE.values())
    (landing_dir / "sales.csv").write_text(
        "\n".join([",".join(SALE), line, line, "cut short"])
    )
    dictionary_frame(spark).write.parquet(str(tmp_path / "dictionary"))
    lake_args = ["--lake", str(tmp_path / "lake")]
    lease_args = ["--run-date", "2026-07-17", "--lease-mode", "calendar"]
    pipeline_args = [
        *lake_args,
        "--dictionary",
        str(tmp_path / "dictionary"),
        *lease_args,
    ]

    main(
        [
            "run",
            "--input",
            str(landing_dir.parent),
            "--stop-after",
            "identify",
            *pipeline_args,
        ]
    )
    main(["stage", "hash", *lake_args])
    receipts = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [
        (receipt["stage"], receipt["counts"]["kept"], receipt["counts"]["rejected"])
        for receipt in receipts
    ] == [
        ("load", 2, 1),
        ("validate", 2, 0),
        ("clean", 1, 1),
        ("identify", 1, 0),
        ("hash", 1, 0),
    ]

    main(["publish", "--table", "sales_from_the_command_line", *lake_args])
    assert (
        spark.table("sales_from_the_command_line").first().remaining_lease
        == "58 years, 5 months"
    )
    main(["dry-run", *pipeline_args])
    assert "S0192301A" in capsys.readouterr().out
    main(["profile", "--output", str(tmp_path / "report"), *lake_args])
    assert (
        spark.read.parquet(str(tmp_path / "report" / "health"))
        .filter("section = 'source'")
        .first()
        .n
        == 2
    )

    (tmp_path / "rules.json").write_text(
        json.dumps([{"column_name": "remaining_lease", "rule": "not_null"}], indent=1)
    )
    main(["stage", "validate", "--rules", str(tmp_path / "rules.json"), *lake_args])
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["counts"]["rejected"] == 2
    )


def test_list_and_query_commands(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert "source_spans: Show each source" in capsys.readouterr().out
    main(
        [
            "query",
            "source_spans",
            "--data",
            small_tables,
            "--output",
            str(tmp_path / "spans"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "spans")).count() == 3


def test_stream_command_processes_pending_notices(spark, tmp_path, capsys):
    notice_frame(spark, {"notice_id": 1}).write.parquet(str(tmp_path / "notices"))
    dictionary_frame(spark).write.parquet(str(tmp_path / "dictionary"))
    command = [
        "stream",
        "hashed",
        "--input",
        str(tmp_path / "notices"),
        "--output",
        str(tmp_path / "live"),
    ]
    with pytest.raises(SystemExit, match="--dictionary"):
        main(command)
    main([*command, "--dictionary", str(tmp_path / "dictionary")])
    assert hashlib.sha256(b"S0192301A").hexdigest()[:12] in capsys.readouterr().out
