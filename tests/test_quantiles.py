"""Quantiles by counting equal those that NumPy takes from sorted values."""

from datetime import date

import numpy as np
import pytest

from flightops.operators import quantiles as Q

QS = [0.0, 0.2, 0.5, 0.7, 0.95, 1.0]


def columns(rows: int) -> dict[str, list]:
    rng = np.random.default_rng(rows)
    return {
        "even": rng.random(rows).tolist(),
        "ties": rng.integers(0, 4, rows).astype(float).tolist(),
        "holes": [None if x < 0.3 else float(x) if x < 0.9 else float("nan") for x in rng.random(rows)],
        "far": np.concatenate([rng.random(rows - 1), [1e300]]).tolist() if rows else [],
        "close": (1 + rng.integers(0, 50, rows) * 2.0**-50).tolist(),
        "one": [7.5] * rows,
        "none": [None] * rows,
    }


def expected(values: list) -> list[float]:
    known = [v for v in values if v is not None and v == v]
    return np.quantile(known, QS).tolist() if known else []


@pytest.mark.parametrize("rows", [0, 1, 2, 11, 5000])
def test_all_columns_at_once(spark, rows):
    data = columns(rows)
    frame = spark.createDataFrame([*zip(*data.values())], ", ".join(f"{c} double" for c in data))
    got = {name: [] for name in data}
    for r in Q.column_quantiles(frame.repartition(3), [*data], QS).orderBy("column", "q").collect():
        got[[*data][r["column"]]].append(r["value"])
    for name, values in data.items():
        assert got[name] == pytest.approx(expected(values), rel=1e-12), name


def test_groups_and_missing_keys(spark, monkeypatch):
    monkeypatch.setattr(Q, "BINS", 3)
    data = columns(900)["even"]
    days = [None, date(2026, 3, 2), date(2026, 3, 3)]
    frame = spark.createDataFrame([(days[i % 3], i % 2, x) for i, x in enumerate(data)], "day date, q int, x double")
    for by, key in ((["day"], lambda i: (days[i % 3],)), (["day", "q"], lambda i: (days[i % 3], i % 2))):
        groups = {}
        for i, x in enumerate(data):
            groups.setdefault(key(i), []).append(x)
        got = {}
        for r in Q.column_quantiles(frame, ["x"], QS, by).collect():
            got.setdefault(tuple(r[: len(by)]), {})[r[len(by) + 1]] = r["value"]
        assert got.keys() == groups.keys()
        for k, values in groups.items():
            assert [got[k][i] for i in range(len(QS))] == pytest.approx(expected(values), rel=1e-12)
