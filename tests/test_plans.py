import warnings

import numpy as np
import pytest
from ordercraft.plans.model import canonical_model_columns


def _model_lines(spark, n=800):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        s, q, d = float(rng.uniform(5, 300)), int(rng.integers(1, 8)), float(rng.choice([0.0, 0.1, 0.2]))
        rows.append((i, s, q, d, 0.2 * s - 30 * d + q + float(rng.normal(0, 1))))
    rows.append((n, 90000.0, 70, 0.8, 5.0))
    rows.append((n + 1, None, 1, 0.1, 1.0))
    return spark.createDataFrame(rows, "row_id long, sales double, quantity int, discount double, profit double")


def test_model_columns_resolved_ignoring_case(spark):
    df = _model_lines(spark, 5).withColumnsRenamed({"sales": "SALES", "profit": "Profit"}).drop("discount")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        resolved, features = canonical_model_columns(df)
    assert features == ("sales", "quantity") and "profit" in resolved.columns
    assert any("discount" in str(w.message) for w in caught)
    with pytest.raises(ValueError):
        canonical_model_columns(df.drop("Profit"))
