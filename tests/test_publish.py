"""A release is published whole or not at all, and a stopped one resumes."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.plans.publish import FailedCheck, Publication, publish, published

DAY = dt.date(2024, 3, 4)


def table(spark, *hashes):
    rows = spark.createDataFrame([("base", h, DAY) for h in hashes], "blockchain string, tx_hash string, block_date date")
    return Publication(rows, ["blockchain", "tx_hash"])


@pytest.mark.parametrize("bad", [("b", "b"), ("b", None)])
def test_failed_check_leaves_the_earlier_release(spark, tmp_path, bad):
    path = str(tmp_path)
    publish(spark, path, "1", {"x": table(spark, "a"), "y": table(spark, "a")})
    with pytest.raises(FailedCheck):
        publish(spark, path, "2", {"x": table(spark, "a", "b"), "y": table(spark, *bad)})
    assert {name: df.count() for name, df in published(spark, path).items()} == {"x": 1, "y": 1}
    mended = publish(spark, path, "2", {"x": table(spark, "a", "b"), "y": table(spark, "b", "c")})
    assert {name: df.count() for name, df in mended.items()} == {"x": 2, "y": 2}


def test_stopped_release_resumes_without_repeats(spark, tmp_path):
    path = str(tmp_path)
    broken = table(spark, "a")
    broken = Publication(broken.rows.selectExpr("*", "raise_error('stopped') AS e"), broken.key)
    with pytest.raises(Exception, match="stopped"):
        publish(spark, path, "1", {"x": table(spark, "a", "b"), "y": broken})
    assert published(spark, path) == {}
    for _ in range(2):
        done = publish(spark, path, "1", {"x": table(spark, "a", "b"), "y": table(spark, "a")})
        assert {name: df.count() for name, df in done.items()} == {"x": 2, "y": 1}


def test_report_covers_all_rows_of_each_table(spark):
    root = data_dir("sf0.001")
    report = jobs.publish_sector_tables(spark, root).groupBy("table_name").sum("row_count").collect()
    assert {name: n for name, n in report} == {
        name: getattr(jobs, name)(spark, root).count()
        for name in ("dex_trades", "token_transfers_enriched", "nft_trades_enriched", "gas_fees")}


def test_each_day_has_a_release_of_its_own(spark, tmp_path):
    root, path = data_dir("sf0.001"), str(tmp_path)
    for day in (11, 12, 12):
        jobs.publish_sector_tables(spark, root, path, dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc))
    assert [p.name for p in sorted((tmp_path / "catalog").iterdir())] == ["release=2024-03-11", "release=2024-03-12"]
