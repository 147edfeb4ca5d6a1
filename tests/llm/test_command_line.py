"""Tests for the corpus report CLI."""

from sunledger.llm.__main__ import REPORTS, main


def test_writes_complete_report(spark, corpus, documents, tmp_path):
    main(["license_scan", "--data", corpus, "--out", f"{tmp_path}/report"], spark)
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(documents)
    assert len(REPORTS) == 10
