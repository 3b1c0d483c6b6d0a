"""The jobs of ``sample_jobs`` as DuckDB SQL, which the tests compare them with."""

from __future__ import annotations

from reactorlens.schema import MEASUREMENTS

_SAMPLES = "(SELECT DISTINCT ON (sample_id) * FROM unit_samples)"
_IN_ORDER = "PARTITION BY unit_id ORDER BY sampled_at, sample_id"

ABNORMAL_EPISODES_SQL = f"""
WITH known AS (
    SELECT * FROM {_SAMPLES} WHERE sampled_at IS NOT NULL AND status IN ('Normal', 'Abnormal')
), numbered AS (
    SELECT *, count(*) FILTER (WHERE status = 'Normal') OVER ({_IN_ORDER}) - (status = 'Normal')::INT AS normals FROM known
)
SELECT unit_id,
       arg_min(sample_id, (sampled_at, sample_id)) FILTER (WHERE status = 'Abnormal') AS first_sample_id,
       min(sampled_at) FILTER (WHERE status = 'Abnormal') AS started_at,
       max(sampled_at) FILTER (WHERE status = 'Abnormal') AS ended_at,
       max(sampled_at) FILTER (WHERE status = 'Normal') AS cleared_at,
       count(*) FILTER (WHERE status = 'Abnormal') AS samples
FROM numbered GROUP BY unit_id, normals HAVING count(*) FILTER (WHERE status = 'Abnormal') > 0
"""

_CELLS = " UNION ALL ".join(
    f"SELECT unit_id, '{c}' AS feature, sampled_at, sample_id, {c} AS value FROM samples WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for c in MEASUREMENTS
)
_OF_CHANNEL = "PARTITION BY unit_id, feature ORDER BY sampled_at, sample_id"

CHANNEL_FLATLINE_RUNS_SQL = f"""
WITH samples AS (SELECT * FROM {_SAMPLES} WHERE sampled_at IS NOT NULL), cells AS ({_CELLS}),
changes AS (SELECT *, value IS DISTINCT FROM lag(value) OVER ({_OF_CHANNEL}) AS new FROM cells),
runs AS (SELECT *, count(*) FILTER (WHERE new) OVER ({_OF_CHANNEL}) AS run FROM changes)
SELECT unit_id, feature, arg_min(sample_id, (sampled_at, sample_id)) AS first_sample_id,
       min(sampled_at) AS started_at, max(sampled_at) AS ended_at, count(*) AS samples, min(value) AS value
FROM runs GROUP BY unit_id, feature, run HAVING count(*) > 10
"""

_LAST = lambda c: f"last_value(CASE WHEN NOT isnan({c}) AND sampled_at IS NOT NULL THEN {c} END IGNORE NULLS) OVER ({_IN_ORDER})"
_FILLED = {c: f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN {c} WHEN sampled_at IS NOT NULL THEN {_LAST(c)} END" for c in MEASUREMENTS}

FILL_MISSING_CELLS_SQL = f"""
SELECT s.sample_id, s.unit_id, s.sampled_at, s.status, {", ".join(f"f.{c}" for c in MEASUREMENTS)},
       ({" + ".join(f"((s.{c} IS NULL OR isnan(s.{c})) AND f.{c} IS NOT NULL)::INT" for c in MEASUREMENTS)})::INT AS filled_cells
FROM {_SAMPLES} s JOIN (
    SELECT sample_id, {", ".join(f"{sql} AS {c}" for c, sql in _FILLED.items())} FROM {_SAMPLES}
) f USING (sample_id)
"""

TELEMETRY_OUTAGES_SQL = f"""
WITH samples AS (SELECT * FROM {_SAMPLES} WHERE sampled_at IS NOT NULL),
pauses AS (
    SELECT unit_id, sampled_at AS last_seen_at, lead(sampled_at) OVER ({_IN_ORDER}) AS resumed_at, status AS last_status FROM samples
)
SELECT unit_id, last_seen_at, resumed_at,
       (epoch_us(coalesce(resumed_at, (SELECT max(sampled_at) FROM samples))) - epoch_us(last_seen_at)) / 1e6 AS seconds, last_status
FROM pauses WHERE epoch_us(coalesce(resumed_at, (SELECT max(sampled_at) FROM samples))) - epoch_us(last_seen_at) > 60000000
"""
