"""What units did over time equals plain loops and SQL, also where it goes on over many slices."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from reactorlens.operators import timelines
from reactorlens.plans import sample_jobs, sample_sql
from tests.conftest import assert_same_rows, data_dir, spark_rows, sql_rows

JOBS = {
    sample_jobs.abnormal_episodes: (sample_sql.ABNORMAL_EPISODES_SQL, ["unit_id", "first_sample_id"]),
    sample_jobs.channel_flatline_runs: (sample_sql.CHANNEL_FLATLINE_RUNS_SQL, ["unit_id", "feature", "first_sample_id"]),
    sample_jobs.fill_missing_cells: (sample_sql.FILL_MISSING_CELLS_SQL, ["sample_id"]),
    sample_jobs.telemetry_outages: (sample_sql.TELEMETRY_OUTAGES_SQL, ["unit_id", "last_seen_at"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_equal_sql(spark, job, folder):
    sql, keys = JOBS[job]
    assert_same_rows(spark_rows(job(spark, data_dir(folder))), sql_rows(data_dir(folder), sql), keys)


SCHEMA = "sample_id long, unit_id long, sampled_at timestamp, status string, a double, b double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Samples made up for the test: unit 1 holds most; states and sensors stay as they are for long."""
    draw = random.Random(8)
    state, a, b, out = "Normal", 1.0, 0.0, []
    for i in range(3_000):
        state = draw.choice(["Normal", "Abnormal"]) if draw.random() < 0.01 else state
        a = float(draw.randrange(3)) if draw.random() < 0.05 else a
        b = draw.choice([0.0, -0.0, 1.5]) if draw.random() < 0.3 else b
        at = None if i % 97 == 0 else datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=i // 2 * 5)
        row = (i * 7919 % 3_001, 1 if i % 10 else 2, at, draw.choice([state] * 20 + [None, "abnormal"]),
               draw.choice([a] * 20 + [None, math.nan]), draw.choice([b] * 9 + [math.inf]))
        out += [row] * draw.choice([1, 1, 1, 2, 3])
    draw.shuffle(out)
    return out


def ordered(rows, unit):
    return sorted({r[0]: r for r in rows if r[1] == unit and r[2]}.values(), key=lambda r: (r[2], r[0]))


def wall(t):
    return t and t.replace(tzinfo=None)


@pytest.mark.parametrize("seconds", [60, 900, 10**7])
def test_episodes_equal_a_loop(spark, rows, seconds):
    expected = set()
    for unit in (1, 2):
        current = None
        for r in ordered(rows, unit):
            if r[3] == "Abnormal":
                current = current or [unit, r[0], r[2], r[2], None, 0]
                current[3], current[5] = r[2], current[5] + 1
            elif r[3] == "Normal" and current:
                expected.add((*current[:4], r[2], current[5]))
                current = None
        if current:
            expected.add(tuple(current))
    found = timelines.abnormal_episodes(spark.createDataFrame(rows, SCHEMA), seconds).collect()
    assert len(found) == len(expected) > 5
    assert {tuple(map(str, (r[0], r[1], wall(r[2]), wall(r[3]), wall(r[4]), r[5]))) for r in found} == {
        tuple(map(str, (e[0], e[1], wall(e[2]), wall(e[3]), wall(e[4]), e[5]))) for e in expected}


@pytest.mark.parametrize("seconds", [60, 900, 10**7])
def test_flatlines_equal_a_loop(spark, rows, seconds):
    expected = set()
    for unit in (1, 2):
        for name, column in (("a", 4), ("b", 5)):
            runs = []
            for r in ordered(rows, unit):
                if r[column] is None or math.isnan(r[column]):
                    continue
                if not runs or runs[-1][1] != r[column]:
                    runs.append([r[0], r[column], 0])
                runs[-1][2] += 1
            expected |= {(unit, name, *map(float, run)) for run in runs if run[2] > 10}
    found = timelines.flatlines(spark.createDataFrame(rows, SCHEMA), ["a", "b"], seconds=seconds).collect()
    assert {(r["unit_id"], r["feature"], r["first_sample_id"], r["value"], r["samples"]) for r in found} == expected
    assert len(found) == len(expected) > 20


@pytest.mark.parametrize("seconds", [60, 10**7])
def test_filling_again_changes_nothing(spark, rows, seconds):
    filled = timelines.fill_missing(spark.createDataFrame(rows, SCHEMA), ["a", "b"], seconds).cache()
    got = {r["sample_id"]: r for r in filled.collect()}
    assert len(got) == filled.count() == len({r[0] for r in rows})
    for unit in (1, 2):
        last = None
        for r in ordered(rows, unit):
            last = last if r[4] is None or math.isnan(r[4]) else r[4]
            assert got[r[0]]["a"] == last
    assert filled.where("isnan(a) OR isnan(b)").count() == 0 and filled.agg({"filled_cells": "sum"}).first()[0] > 50
    again = timelines.fill_missing(filled.drop("filled_cells"), ["a", "b"], seconds)
    assert again.drop("filled_cells").exceptAll(filled.drop("filled_cells")).count() == 0


def test_no_samples(spark):
    none = spark.createDataFrame([], SCHEMA)
    for found in (timelines.abnormal_episodes(none), timelines.flatlines(none, ["a"]), timelines.fill_missing(none, ["a"]), timelines.outages(none)):
        assert found.count() == 0
