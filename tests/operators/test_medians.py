import numpy as np

from tablepulse.operators.medians import Median, compute_exact_medians
from tests.samples import table


def test_medians_are_exact_after_multiple_refinement_passes(spark):
    rng = np.random.default_rng(1)
    columns = [
        rng.lognormal(0, 8, 150_001),
        rng.normal(size=20_000),
        np.repeat([1.0, 1e12], 3000),
        np.concatenate([np.zeros(5000), rng.uniform(1, 2, 5000)]),
        np.concatenate([rng.uniform(-2, -1, 4999), np.zeros(5001)]),
        np.array([]),
        np.array([7.0]),
        np.array([1.0, 2.0]),
    ]
    rows = [
        (position, value)
        for position, values in enumerate(columns)
        for value in values.tolist()
    ]
    medians = compute_exact_medians(
        table(spark, rows, "position int, value double").repartition(6),
        len(columns),
        sort_limit=1,
    )
    assert medians == [
        Median(len(values), np.median(values) if len(values) else None)
        for values in columns
    ]
