"""Feature vectors equal the labelled set's cells, and approximate ranks lie where they should."""

from __future__ import annotations

import math
import statistics

import pytest

from reactorlens.plans import file_jobs, model_jobs, profile_reports, readings_jobs
from reactorlens.schema import MEASUREMENTS
from tests.conftest import sql_rows

_NUMBERS = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS)
LABELLED_SQL = f"""
SELECT * FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id, ingested_at DESC)
WHERE status IN ('Normal', 'Abnormal') AND {_NUMBERS}
"""


def test_vectors_hold_the_measurements(spark, sf001):
    rows = {r["reading_id"]: r for r in sql_rows(sf001, LABELLED_SQL)}
    classes = [r["status"] for r in rows.values()]
    labels = {c: float(i) for i, c in enumerate(sorted(set(classes), key=lambda c: -classes.count(c)))}
    found = model_jobs.assemble_features(spark, sf001).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = rows[r["reading_id"]]
        assert list(r["features"]) == [expected[c] for c in MEASUREMENTS] and r["label"] == labels[expected["status"]]

    spread = [statistics.stdev(r[c] for r in rows.values()) for c in MEASUREMENTS]
    scaled = model_jobs.scale_features(spark, sf001).collect()
    assert len(scaled) == len(rows)
    for r in scaled[::50]:
        assert list(r["scaled_features"]) == pytest.approx([rows[r["reading_id"]][c] / s for c, s in zip(MEASUREMENTS, spread)], rel=1e-9)


def is_near(cells: list[float], value: float, share: float) -> bool:
    """Whether ``value`` is one of ``cells`` and lies within a ten-thousandth of its rank."""
    places = [i for i, x in enumerate(sorted(cells), 1) if x == value]
    wanted, off = math.ceil(share * len(cells)), len(cells) / 10_000 + 1
    return bool(places) and places[0] - off <= wanted <= places[-1] + off


def test_approximate_ranks_are_observed_and_near(spark, sf001):
    readings = sql_rows(sf001, f"SELECT status, unit_id, {', '.join(MEASUREMENTS)} FROM sensor_readings")
    cells = lambda key, of, c: [r[c] for r in readings if r[key] == of and r[c] is not None and not math.isnan(r[c])]
    medians = profile_reports.group_median_approx(spark, sf001).collect()
    assert len(medians) == len({r["status"] for r in readings})
    assert all(is_near(cells("status", r["status"], c), r[c], 0.5) for r in medians for c in MEASUREMENTS)
    for r in readings_jobs.unit_quantiles_approx(spark, sf001).collect():
        own = cells("unit_id", r["unit_id"], r["feature"])
        assert r["n"] == len(own)
        assert all(is_near(own, r[name], share) for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))


def test_missing_cells_of_files_are_counted(spark, sf001):
    rows = [r.asDict() for r in file_jobs.parsed_drops(spark, sf001).collect()]
    found = file_jobs.csv_missing_counts(spark, sf001).first().asDict()
    assert found["rows"] == len(rows) > 0 and found["status"] == sum(r["status"] is None for r in rows)
    for c in MEASUREMENTS:
        assert found[c] == sum(r[c] is None or math.isnan(r[c]) for r in rows)
