"""Physical-plan checks: the hot paths stay in the JVM and filters reach scans."""

import os

import pytest

from pegwatch.operators.health import for_token, peg_health
from pegwatch.operators.rolling import zscore_for_period, zscore_population
from pegwatch.sources import read_ticks, table_path


@pytest.fixture()
def plan_of(spark, capsys):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def plan(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    yield plan
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _ticks(spark, data_dir):
    return read_ticks(spark, table_path(os.path.join(data_dir, "sf0.001"), "ticks"))


def test_zscore_plan_has_no_python_and_no_range_shuffle(spark, data_dir, plan_of):
    plan = plan_of(zscore_population(peg_health(_ticks(spark, data_dir))))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "rangepartitioning" not in plan
    assert "Window" in plan
    assert "ReadSchema: struct<timestamp:bigint,token:string,price:double>" in plan


def test_token_filter_reaches_the_scan(spark, data_dir, plan_of):
    plan = plan_of(zscore_population(for_token(peg_health(_ticks(spark, data_dir)), "XTGD")))
    assert "EqualTo(token,XTGD)" in plan


def test_period_cut_reaches_the_scan(spark, data_dir, plan_of):
    plan = plan_of(zscore_for_period(peg_health(_ticks(spark, data_dir)), 1711929600, 1712534399))
    assert "GreaterThanOrEqual(timestamp,1711843200)" in plan
    assert "LessThanOrEqual(timestamp,1712534399)" in plan
