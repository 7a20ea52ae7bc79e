"""Plan shape: no Python evaluation, pruned scans, broadcast lookups and
partition pruning where the jobs promise them."""

from __future__ import annotations

import pytest

from estatelens import schemas as S
from estatelens.operators import encoding as enc
from estatelens.operators.features import clean_districts
from estatelens.plans import analysis, scoring
from estatelens.sources.tables import read_districts


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize(
    "job",
    [analysis.price_stats, analysis.correlation_matrix, analysis.histograms, analysis.segment_income_profile,
     analysis.encoded_feature_matrix, scoring.request_features],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_grid_scan_reads_only_coordinates(spark, sf001):
    text = plan_text(analysis.geo_density_grid(spark, sf001))
    assert "ReadSchema: struct<longitude:double,latitude:double>" in text


def test_encoding_join_is_broadcast(spark, sf001):
    clean = clean_districts(read_districts(spark, sf001))
    text = plan_text(enc.encoded_feature_matrix(clean, enc.target_encode_fit(clean)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_clean_filter_reaches_the_scan(spark, sf001):
    text = plan_text(analysis.price_stats(spark, sf001))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for c in S.SOURCE_COLUMNS:
        assert f"IsNotNull({c})" in pushed
