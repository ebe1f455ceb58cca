"""AHP weights compared with a direct NumPy solution of each panel's matrix."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from segmentkit.operators import ahp
from segmentkit.plans.customers import SURVEY_JUDGEMENTS_SQL

RANDOM_INDEX = {3: 0.58, 4: 0.90}


def numpy_weights(judgements, panel: str, context: str) -> tuple[np.ndarray, float]:
    criteria, questions = ahp.CONTEXTS[context]
    n = len(criteria)
    a = np.eye(n)
    k = 0
    for i in range(n):
        for j in range(i + 1, n):
            v = judgements[(judgements.panel == panel) & (judgements.question == questions[k])].ratio.to_numpy()
            a[i, j] = np.exp(np.log(v).mean())
            a[j, i] = 1 / a[i, j]
            k += 1
    w = (a / a.sum(axis=0)).mean(axis=1)
    lam = ((a @ w) / w).mean()
    return w, (lam - n) / (n - 1) / RANDOM_INDEX[n]


def test_weights_match_numpy(spark, sf_mid):
    path = os.path.join(sf_mid, "survey_response.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW survey_response AS SELECT * FROM read_parquet('{path}')")
    judgements = con.execute(SURVEY_JUDGEMENTS_SQL).df()
    rows = ahp.ahp_weights(spark.read.parquet(path)).collect()
    assert len(rows) == 2 * judgements.panel.nunique()
    for r in rows:
        w, cr = numpy_weights(judgements, r.panel, r.context)
        criteria = ahp.CONTEXTS[r.context][0]
        expected = dict(zip(criteria, np.round(w, 4)))
        for c in ("length", "recency", "frequency", "monetary"):
            assert getattr(r, f"w_{c}") == pytest.approx(expected.get(c, 0.0), abs=1e-12)
        assert r.cr == pytest.approx(cr, rel=1e-9)
        assert r.accepted == (cr < 0.2)


def test_single_respondent_with_odd_answers(spark):
    # Made-up answers: labels padded or in the wrong case, fractions and junk all count as 1.
    rows = [(1, "p", "  Sangat Setuju ", "setuju", "1/3", "0.5", "junk", None, "Netral", "7", "2.5")]
    df = spark.createDataFrame(rows, "row_seq long, panel string, l_r string, l_f string, l_m string, "
                                     "r_f string, r_m string, f_m string, p_r_f string, p_r_m string, p_f_m string")
    got = {r.context: r for r in ahp.ahp_weights(df).collect()}
    a = np.array([[1, 5, 1, 1], [1 / 5, 1, 1, 1], [1, 1, 1, 1], [1, 1, 1, 1.0]])
    w = (a / a.sum(axis=0)).mean(axis=1)
    assert got["LRFM"].w_length == pytest.approx(round(w[0], 4), abs=1e-12)
    assert got["PRODUCT"].w_length == 0.0
    assert got["LRFM"].respondents == 1
