"""The command line: listing reports and writing one as Parquet."""

from __future__ import annotations

from lotwatch.__main__ import main, report_names
from lotwatch.plans import marts
from tests.conftest import data_dir


def test_list_names_every_report(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == report_names()
    assert {"market_deals", "detect_changes", "stream_price_state", "replay_scans"} <= set(printed)


def test_report_writes_the_result(spark, scratch):
    d = data_dir("sf0.01")
    main(["report", "regional_trends", "--tables", d, "--out", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(written.collect()) == sorted(marts.run_regional_trends(spark, d).collect())
