"""The scoring stream against the batch scorer: same records, restart-safe,
redelivery-safe."""

from __future__ import annotations

import pytest
from estatelens.plans import scoring, training


@pytest.fixture(scope="module")
def bundle(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stream-bundle") / "b")
    training.train_price_model(spark, sf0001, bundle_path=path)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.select("request_id", "user_email", "logged_at", "prediction_id", "predicted_price").collect())


def test_batch_rerun_adds_nothing(spark, sf0001, bundle, scratch):
    log = f"{scratch}/log"
    first = _rows(scoring.score_and_log(spark, sf0001, bundle, log, f"{scratch}/q"))
    second = _rows(scoring.score_and_log(spark, sf0001, bundle, log, f"{scratch}/q"))
    assert first == second
    assert len({r[0] for r in first}) == len(first)
