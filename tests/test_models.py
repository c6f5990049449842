"""Learned coefficients, AUC and calibration against direct NumPy computations."""

import os

import numpy as np
import pytest

from vigilant.plans import models
from vigilant.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def _newton_logit(x, y, iters=50):
    x1 = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ b))
        grad = x1.T @ (y - p)
        hess = (x1 * (p * (1 - p))[:, None]).T @ x1
        b = b + np.linalg.solve(hess, grad)
    return b


def _pairwise_auc(score, label):
    pos, neg = score[label == 1], score[label == 0]
    diff = pos[:, None] - neg[None, :]
    return ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg))


def _population(t):
    pdf = models.churn_population(t).toPandas()
    return pdf[models.CHURN_TERMS].to_numpy(float), pdf["label"].to_numpy(float), pdf


def test_fit_churn_model_is_the_mle(t):
    x, y, _ = _population(t)
    expected = _newton_logit(x, y)
    got = {r.term: r.coefficient for r in models.fit_churn_model(t).collect()}
    names = ["intercept"] + models.CHURN_TERMS
    assert np.allclose([got[n] for n in names], expected, atol=1e-5)


def test_risk_score_auc_is_pairwise_share(t):
    x, y, _ = _population(t)
    z = -2.1 + x @ np.array([0.75, 0.55, 0.35, 0.20])
    score = 1 / (1 + np.exp(-z))
    row = models.risk_score_evaluation(t).first()
    assert row.customers == len(y)
    assert row.churn_rate == pytest.approx(y.mean())
    assert row.auc == pytest.approx(_pairwise_auc(score, y), abs=1e-9)


def test_calibrated_intercept_matches_observed_rate(t):
    x, y, _ = _population(t)
    row = models.calibrate_churn_intercept(t).first()
    z = row.intercept + x @ np.array([0.75, 0.55, 0.35, 0.20])
    assert (1 / (1 + np.exp(-z))).mean() == pytest.approx(y.mean(), abs=1e-6)
    assert row.target_rate == pytest.approx(y.mean())


def test_holdout_auc(t):
    x, y, pdf = _population(t)
    test = (pdf["customer_id"] % 5 == 0).to_numpy()
    b = _newton_logit(x[~test], y[~test])
    score = np.column_stack([np.ones(test.sum()), x[test]]) @ b
    row = models.churn_model_holdout_auc(t).first()
    assert (row.train_rows, row.test_rows) == ((~test).sum(), test.sum())
    assert row.auc == pytest.approx(_pairwise_auc(score, y[test]), abs=1e-6)


def test_fee_adjustments_least_squares(t):
    from vigilant.functions.common import CHANNELS, REGIONS
    subs = t.subscriptions.toPandas()
    cust = t.customers.dropDuplicates(["customer_id"]).toPandas()
    df = subs[subs.monthly_fee.notna()].merge(cust, on="customer_id")
    df = df[df.region.isin(REGIONS) & df.acquisition_channel.isin(CHANNELS)]
    regions = [r for r in REGIONS if r != "Andalucía"]
    channels = [c for c in CHANNELS if c != "Phone"]
    x = np.column_stack([np.ones(len(df))] + [(df.region == r).to_numpy(float) for r in regions]
                        + [(df.acquisition_channel == c).to_numpy(float) for c in channels])
    beta, *_ = np.linalg.lstsq(x, df.monthly_fee.astype(float).to_numpy(), rcond=None)
    got = {r.term: r.coefficient for r in models.estimate_fee_adjustments(t).collect()}
    names = (["intercept"] + [f"region={r}" for r in regions]
             + [f"channel={c}" for c in channels])
    assert np.allclose([got[n] for n in names], beta, atol=1e-6)
    assert {r.rows_used for r in models.estimate_fee_adjustments(t).collect()} == {len(df)}


def test_score_deciles_are_equal_count_bands(t):
    _, y, pdf = _population(t)
    out = sorted(models.churn_score_deciles(t).collect())
    sizes = [r.customers for r in out]
    assert sum(sizes) == len(y) and max(sizes) - min(sizes) <= 1
    assert [r.decile for r in out] == list(range(1, 11))
