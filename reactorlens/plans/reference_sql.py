"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent formulation of one job's result over the plant
tables registered as views under their own names. The tests run both and compare
them; the SQL plays no part in the jobs themselves.
"""

from __future__ import annotations

from reactorlens.schema import MEASUREMENTS


def _each(template: str, sep: str = ",\n  ") -> str:
    return sep.join(template.format(c=c) for c in MEASUREMENTS)


def _present(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_P = {c: _present(c) for c in MEASUREMENTS}


def _group_stat(fn: str) -> str:
    cols = ",\n  ".join(f"{fn}({_P[c]}) AS {c}" for c in MEASUREMENTS)
    return f"SELECT status,\n  {cols}\nFROM sensor_readings GROUP BY status"


GROUP_MAX_SQL = _group_stat("max")
GROUP_MIN_SQL = _group_stat("min")
GROUP_MEAN_SQL = _group_stat("avg")
GROUP_VARIANCE_SQL = _group_stat("var_samp")

_LONG = "\nUNION ALL ".join(
    f"SELECT reading_id, unit_id, ingested_at, status, '{c}' AS feature, {c} AS value FROM sensor_readings"
    for c in MEASUREMENTS
)

TO_LONG_SQL = _LONG

KEYED_SUM_MEAN_SQL = f"""
WITH l AS ({_LONG})
SELECT status, feature, count(*) AS rows,
  count(CASE WHEN isnan(value) THEN NULL ELSE value END) AS n,
  sum(CASE WHEN isnan(value) THEN NULL ELSE value END) AS sum,
  avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mean
FROM l GROUP BY status, feature
"""

VALUE_COUNTS_SQL = f"""
WITH l AS ({_LONG})
SELECT status, feature, value, count(*) AS n FROM l GROUP BY status, feature, value
"""

GROUP_MODE_SQL = f"""
WITH l AS ({_LONG}),
c AS (SELECT status, feature, value, count(*) AS n FROM l
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY status, feature ORDER BY n DESC, value) AS k FROM c),
g AS (SELECT DISTINCT status FROM sensor_readings)
SELECT g.status,
  {_each("max(CASE WHEN r.feature = '{c}' THEN r.value END) AS {c}")}
FROM g LEFT JOIN r ON r.status IS NOT DISTINCT FROM g.status AND r.k = 1
GROUP BY g.status
"""

_EXACT_Q = f"""
WITH l AS ({_LONG}),
v AS (SELECT status, feature, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)),
o AS (SELECT status, feature, value,
        row_number() OVER (PARTITION BY status, feature ORDER BY value) AS pos,
        count(*) OVER (PARTITION BY status, feature) AS n FROM v),
q AS (SELECT status, feature,
        max(CASE WHEN pos = greatest(1, ceil(0.5 * n)) THEN value END) AS median,
        max(CASE WHEN pos = greatest(1, ceil(0.25 * n)) THEN value END) AS q1,
        max(CASE WHEN pos = greatest(1, ceil(0.75 * n)) THEN value END) AS q3
      FROM o GROUP BY status, feature)
"""

CLASS_PROFILE_EXACT_SQL = f"""
{_EXACT_Q},
g AS (SELECT DISTINCT status FROM sensor_readings),
stats AS (SELECT unnest(['median', 'q1', 'q3']) AS statistic),
quart AS (
  SELECT g.status, s.statistic,
    {_each("max(CASE WHEN q.feature = '{c}' THEN CASE s.statistic WHEN 'median' THEN q.median WHEN 'q1' THEN q.q1 ELSE q.q3 END END) AS {c}")}
  FROM g CROSS JOIN stats s LEFT JOIN q ON q.status IS NOT DISTINCT FROM g.status
  GROUP BY g.status, s.statistic),
m AS (
  SELECT status, {_each("max(" + "CASE WHEN isnan({c}) THEN NULL ELSE {c} END" + ") AS max_{c}, min(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS min_{c}, avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS mean_{c}, var_samp(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS var_{c}")}
  FROM sensor_readings GROUP BY status)
SELECT status, 'max' AS statistic, {_each("max_{c} AS {c}")} FROM m
UNION ALL SELECT status, 'min', {_each("min_{c}")} FROM m
UNION ALL SELECT status, 'mean', {_each("mean_{c}")} FROM m
UNION ALL SELECT status, 'variance', {_each("var_{c}")} FROM m
UNION ALL SELECT * FROM quart
UNION ALL SELECT * FROM (
  {GROUP_MODE_SQL.replace("SELECT g.status,", "SELECT g.status, 'mode' AS statistic,", 1)}
)
"""

GROUP_MEDIAN_EXACT_SQL = f"""
{_EXACT_Q},
g AS (SELECT DISTINCT status FROM sensor_readings)
SELECT g.status,
  {_each("max(CASE WHEN q.feature = '{c}' THEN q.median END) AS {c}")}
FROM g LEFT JOIN q ON q.status IS NOT DISTINCT FROM g.status
GROUP BY g.status
"""

GROUP_QUARTILES_EXACT_SQL = f"""
{_EXACT_Q},
g AS (SELECT DISTINCT status FROM sensor_readings),
s AS (SELECT unnest(['q1', 'q3']) AS quartile)
SELECT g.status, s.quartile,
  {_each("max(CASE WHEN q.feature = '{c}' THEN CASE s.quartile WHEN 'q1' THEN q.q1 ELSE q.q3 END END) AS {c}")}
FROM g CROSS JOIN s LEFT JOIN q ON q.status IS NOT DISTINCT FROM g.status
GROUP BY g.status, s.quartile
"""

TOP_VALUES_SQL = f"""
WITH l AS ({_LONG}),
c AS (SELECT status, feature, value, count(*) AS n FROM l
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY status, feature ORDER BY n DESC, value) AS rank FROM c)
SELECT status, feature, rank, value, n FROM r WHERE rank <= 5
"""

BOX_STATS_SQL = f"""
WITH l AS ({_LONG}),
v AS (SELECT status, feature, value FROM l WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT status, feature, count(*) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM v GROUP BY status, feature),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.status, f.feature, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
  min(CASE WHEN v.value >= f.lower_fence THEN v.value END) AS lower_whisker,
  max(CASE WHEN v.value <= f.upper_fence THEN v.value END) AS upper_whisker,
  count(CASE WHEN v.value < f.lower_fence OR v.value > f.upper_fence THEN 1 END) AS outliers
FROM f JOIN v ON v.status IS NOT DISTINCT FROM f.status AND v.feature = f.feature
GROUP BY ALL
"""

BOX_OUTLIERS_SQL = f"""
WITH l AS ({_LONG}),
v AS (SELECT * FROM l WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT status, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY status, feature),
f AS (SELECT status, feature, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT v.reading_id, v.ingested_at, v.unit_id, v.status, v.feature, v.value, f.lower_fence, f.upper_fence
FROM v JOIN f ON v.status IS NOT DISTINCT FROM f.status AND v.feature = f.feature
WHERE v.value < f.lower_fence OR v.value > f.upper_fence
"""

MISSING_COUNTS_SQL = (
    "SELECT count(*) FILTER (WHERE reading_id IS NULL) AS reading_id,\n"
    "  count(*) FILTER (WHERE unit_id IS NULL) AS unit_id,\n"
    "  count(*) FILTER (WHERE read_at IS NULL) AS read_at,\n"
    "  count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at,\n"
    "  count(*) FILTER (WHERE status IS NULL) AS status,\n  "
    + _each("count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}")
    + ",\n  count(*) FILTER (WHERE source_file IS NULL) AS source_file\nFROM sensor_readings"
)

_MISSING_CELLS = " + ".join(f"CAST({c} IS NULL OR isnan({c}) AS INTEGER)" for c in MEASUREMENTS)

MISSING_BY_UNIT_DAY_SQL = f"""
SELECT unit_id, CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE ({_MISSING_CELLS}) > 0) AS incomplete_rows,
  CAST(sum({_MISSING_CELLS}) AS BIGINT) AS missing_cells,
  count(*) FILTER (WHERE status IS NULL) AS unlabelled_rows,
  count(*) FILTER (WHERE read_at IS NULL) AS no_clock_rows
FROM sensor_readings GROUP BY ALL
"""

LATE_READINGS_BY_UNIT_SQL = """
SELECT unit_id, count(*) AS rows,
  count(*) FILTER (WHERE read_at IS NULL) AS no_clock_rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(read_at) > CAST(21600000000 AS BIGINT)) AS late_rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(read_at) > CAST(21600000000 AS BIGINT)) / count(*) AS late_share,
  CAST(max(floor((epoch_us(ingested_at) - epoch_us(read_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM sensor_readings GROUP BY unit_id
"""

OUT_OF_RANGE_CELLS_SQL = f"""
WITH l AS ({_LONG})
SELECT l.reading_id, l.ingested_at, l.unit_id, l.feature, l.value, c.valid_min, c.valid_max
FROM l JOIN sensor_channels c ON c.column_name = l.feature
WHERE l.value IS NOT NULL AND NOT isnan(l.value) AND (l.value < c.valid_min OR l.value > c.valid_max)
"""

_DAY_LONG = "\nUNION ALL ".join(
    f"SELECT unit_id, CAST(timezone('UTC', read_at) AS DATE) AS day, '{c}' AS feature, {c} AS value FROM sensor_readings"
    for c in MEASUREMENTS
)

CHANNEL_CLASS_SEPARATION_SQL = f"""
WITH l AS (SELECT * FROM ({_LONG}) WHERE status IN ('Normal', 'Abnormal') AND value IS NOT NULL AND NOT isnan(value)),
c AS (SELECT feature, value, count(*) FILTER (WHERE status = 'Normal') AS pos,
        count(*) FILTER (WHERE status = 'Abnormal') AS neg FROM l GROUP BY ALL),
s AS (SELECT feature, value,
        coalesce(sum(pos) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_lt,
        coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_lt,
        sum(pos) OVER (PARTITION BY feature) AS pos_total, sum(neg) OVER (PARTITION BY feature) AS neg_total FROM c),
k AS (SELECT feature, value, pos_total + neg_total AS n,
        pos_lt + neg_total - neg_lt AS below, neg_lt + pos_total - pos_lt AS above FROM s),
r AS (SELECT feature, n, value AS threshold, below >= above AS normal_below, greatest(below, above) AS correct,
        row_number() OVER (PARTITION BY feature ORDER BY greatest(below, above) DESC, value ASC, below >= above DESC) AS rk
      FROM k)
SELECT feature, n, threshold, normal_below, correct, correct / n AS accuracy FROM r WHERE rk = 1
"""

UNIT_SENSOR_DRIFT_SQL = f"""
WITH l AS (SELECT * FROM ({_DAY_LONG}) WHERE value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT unit_id, day, feature, count(*) AS cells, avg(value) AS daily_mean FROM l GROUP BY ALL),
u AS (SELECT unit_id, feature, avg(value) AS unit_mean, stddev_samp(value) AS unit_stddev FROM l GROUP BY ALL)
SELECT d.unit_id, d.day, d.feature, d.cells, d.daily_mean, u.unit_mean, u.unit_stddev,
  CASE WHEN u.unit_stddev > 0 THEN (d.daily_mean - u.unit_mean) / u.unit_stddev END AS z_score
FROM d JOIN u ON d.unit_id IS NOT DISTINCT FROM u.unit_id AND d.feature = u.feature
"""

CHANNEL_OUT_OF_RANGE_RATE_SQL = f"""
WITH l AS ({_DAY_LONG}),
t AS (
  SELECT l.unit_id, l.day, l.feature,
    count(*) FILTER (WHERE l.value IS NOT NULL AND NOT isnan(l.value)) AS cells,
    count(*) FILTER (WHERE l.value IS NOT NULL AND NOT isnan(l.value)
                     AND (l.value < c.valid_min OR l.value > c.valid_max)) AS out_of_range
  FROM l JOIN sensor_channels c ON c.column_name = l.feature
  GROUP BY l.unit_id, l.day, l.feature)
SELECT *, CASE WHEN cells = 0 THEN NULL ELSE out_of_range / cells END AS out_of_range_share FROM t
"""

DUPLICATE_READINGS_SQL = """
SELECT reading_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions,
  min(f) AS first_ingested_at, max(l) AS last_ingested_at
FROM (SELECT reading_id, unit_id, read_at, ingested_at, status, {cols}, source_file,
             count(*) AS c, min(ingested_at) AS f, max(ingested_at) AS l
      FROM sensor_readings GROUP BY ALL) d
GROUP BY reading_id HAVING sum(c) > 1
""".replace("{cols}", ", ".join(MEASUREMENTS))

UNIT_CLASS_SUMMARY_SQL = f"""
WITH l AS ({_LONG})
SELECT unit_id, status, feature,
  count(CASE WHEN isnan(value) THEN NULL ELSE value END) AS n,
  min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS min,
  max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS max,
  avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mean,
  var_samp(CASE WHEN isnan(value) THEN NULL ELSE value END) AS variance
FROM l GROUP BY unit_id, status, feature
"""

REACTOR_TYPE_CLASS_MEANS_SQL = f"""
SELECT u.reactor_type, r.status, count(*) AS rows,
  {_each("avg(CASE WHEN isnan(r.{c}) THEN NULL ELSE r.{c} END) AS {c}")}
FROM sensor_readings r JOIN reactor_units u ON u.unit_id = r.unit_id
GROUP BY u.reactor_type, r.status
"""

DAILY_UNIT_MEANS_SQL = f"""
SELECT unit_id, CAST(timezone('UTC', read_at) AS DATE) AS day, count(*) AS rows,
  {_each("avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}")}
FROM sensor_readings WHERE read_at IS NOT NULL GROUP BY ALL
"""

ABNORMAL_SHARE_BY_UNIT_SQL = """
SELECT r.unit_id, any_value(u.site_name) AS site_name,
  count(*) FILTER (WHERE r.status IN ('Normal', 'Abnormal')) AS labelled,
  count(*) FILTER (WHERE r.status = 'Abnormal') AS abnormal,
  CASE WHEN count(*) FILTER (WHERE r.status IN ('Normal', 'Abnormal')) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE r.status = 'Abnormal')
            / count(*) FILTER (WHERE r.status IN ('Normal', 'Abnormal')) END AS abnormal_share
FROM sensor_readings r LEFT JOIN reactor_units u ON u.unit_id = r.unit_id
GROUP BY r.unit_id
"""

ABNORMAL_SHARE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', read_at) AS DATE)) AS DATE) AS month,
  count(*) FILTER (WHERE status IN ('Normal', 'Abnormal')) AS labelled,
  count(*) FILTER (WHERE status = 'Abnormal') AS abnormal,
  CASE WHEN count(*) FILTER (WHERE status IN ('Normal', 'Abnormal')) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE status = 'Abnormal')
            / count(*) FILTER (WHERE status IN ('Normal', 'Abnormal')) END AS abnormal_share
FROM sensor_readings WHERE read_at IS NOT NULL GROUP BY 1
"""

UNIT_KIND_MEANS_WIDE_SQL = f"""
WITH l AS ({_LONG}),
k AS (SELECT l.unit_id, c.sensor_kind, l.value FROM l JOIN sensor_channels c ON c.column_name = l.feature),
u AS (SELECT unit_id, count(*) AS rows FROM sensor_readings GROUP BY unit_id)
SELECT u.unit_id, u.rows,
  (SELECT avg(CASE WHEN isnan(value) THEN NULL ELSE value END) FROM k WHERE k.unit_id = u.unit_id AND sensor_kind = 'power_range') AS power_range,
  (SELECT avg(CASE WHEN isnan(value) THEN NULL ELSE value END) FROM k WHERE k.unit_id = u.unit_id AND sensor_kind = 'pressure') AS pressure,
  (SELECT avg(CASE WHEN isnan(value) THEN NULL ELSE value END) FROM k WHERE k.unit_id = u.unit_id AND sensor_kind = 'vibration') AS vibration
FROM u
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS)


def _pairs(group: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {a} AS x, {b} AS y, {group} FROM complete"
        for a in MEASUREMENTS
        for b in MEASUREMENTS
    )


_PAIRS = _pairs("status")

CORRELATION_MATRIX_SQL = f"""
WITH complete AS (SELECT * FROM sensor_readings WHERE {_COMPLETE}),
p AS ({_PAIRS})
SELECT feature_a, feature_b,
  CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM p GROUP BY feature_a, feature_b
"""

CLASS_CORRELATION_MATRIX_SQL = f"""
WITH complete AS (SELECT * FROM sensor_readings WHERE status IS NOT NULL AND {_COMPLETE}),
p AS ({_PAIRS})
SELECT status, feature_a, feature_b,
  CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM p GROUP BY status, feature_a, feature_b
"""

UNIT_CORRELATION_MATRIX_SQL = f"""
WITH complete AS (SELECT * FROM sensor_readings WHERE unit_id IS NOT NULL AND {_COMPLETE}),
p AS ({_pairs("unit_id")})
SELECT unit_id, feature_a, feature_b,
  CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM p GROUP BY unit_id, feature_a, feature_b
"""

PAIR_CORRELATION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
  CASE WHEN count(*) < 2 OR var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL
       ELSE covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END AS r
FROM sensor_readings WHERE {a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"""
    for a, b in (
        ("power_range_sensor_1", "pressure_sensor_1"),
        ("vibration_sensor_1", "vibration_sensor_2"),
        ("power_range_sensor_3", "vibration_sensor_4"),
    )
)

_ROW_ORDER = ", ".join(["status", *MEASUREMENTS])
_ELIGIBLE = f"status IS NOT NULL AND {_COMPLETE}"

MAX_ROW_SQL = f"SELECT {_ROW_ORDER} FROM sensor_readings WHERE {_ELIGIBLE} ORDER BY {', '.join(c + ' DESC' for c in ['status', *MEASUREMENTS])} LIMIT 1"
MIN_ROW_SQL = f"SELECT {_ROW_ORDER} FROM sensor_readings WHERE {_ELIGIBLE} ORDER BY {_ROW_ORDER} LIMIT 1"

EXTREMES_REPORT_SQL = f"""
SELECT 'max_row' AS statistic, * FROM ({MAX_ROW_SQL})
UNION ALL SELECT 'min_row' AS statistic, * FROM ({MIN_ROW_SQL})
UNION ALL SELECT 'mean' AS statistic, status, {_each("avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}")}
FROM sensor_readings GROUP BY status
"""

_SCORED = """scored AS (
  SELECT *, CASE WHEN status = 'Normal' THEN 1 ELSE 0 END AS label,
    CASE WHEN vibration_sensor_1 IS NOT NULL AND NOT isnan(vibration_sensor_1) AND vibration_sensor_1 < 12.0
         THEN 1 ELSE 0 END AS prediction
  FROM sensor_readings WHERE status IN ('Normal', 'Abnormal'))"""

_COUNTS = """count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn"""

PREDICTION_COUNTS_SQL = f"""WITH {_SCORED}
SELECT p.prediction, count(s.prediction) AS rows
FROM (SELECT 0 AS prediction UNION ALL SELECT 1) p LEFT JOIN scored s ON s.prediction = p.prediction
GROUP BY p.prediction"""

CONFUSION_MATRIX_SQL = f"WITH {_SCORED}\nSELECT {_COUNTS} FROM scored"

ERROR_RATE_SQL = f"""WITH {_SCORED}
SELECT count(*) AS rows, count(*) FILTER (WHERE label <> prediction) AS errors,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE label <> prediction) / count(*) END AS error_rate
FROM scored"""

ACCURACY_SQL = f"""WITH {_SCORED}
SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM scored"""

_RATE = "CASE WHEN ({d}) = 0 THEN NULL ELSE ({n}) / ({d}) END"

POSITIVE_CLASS_RATES_SQL = f"""WITH {_SCORED}, c AS (SELECT {_COUNTS} FROM scored)
SELECT tp, fp, fn, {_RATE.format(n="tp", d="tp + fp")} AS ppv, {_RATE.format(n="tp", d="tp + fn")} AS sensitivity FROM c"""

NEGATIVE_CLASS_RATES_SQL = f"""WITH {_SCORED}, c AS (SELECT {_COUNTS} FROM scored)
SELECT tn, fn, fp, {_RATE.format(n="tn", d="tn + fn")} AS npv, {_RATE.format(n="tn", d="tn + fp")} AS specificity FROM c"""

RULE_METRICS_BY_UNIT_SQL = f"""WITH {_SCORED}, c AS (SELECT unit_id, {_COUNTS} FROM scored GROUP BY unit_id)
SELECT unit_id, tp, fp, tn, fn,
  {_RATE.format(n="tp + tn", d="tp + fp + tn + fn")} AS accuracy,
  {_RATE.format(n="tp", d="tp + fp")} AS ppv, {_RATE.format(n="tn", d="tn + fn")} AS npv,
  {_RATE.format(n="tp", d="tp + fn")} AS sensitivity, {_RATE.format(n="tn", d="tn + fp")} AS specificity
FROM c"""

SELECT_FEATURES_SQL = f"SELECT {', '.join(MEASUREMENTS)} FROM sensor_readings"

READINGS_OF_CLASS_SQL = "SELECT * FROM sensor_readings WHERE status = 'Abnormal'"

ENCODE_LABEL_SQL = """
SELECT status, n, CAST(row_number() OVER (ORDER BY n DESC, status) - 1 AS DOUBLE) AS label
FROM (SELECT status, count(*) AS n FROM sensor_readings WHERE status IS NOT NULL GROUP BY status)
"""

LATEST_READINGS_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS k FROM sensor_readings
) WHERE k = 1
"""

_LABELLED = f"""labelled AS (
  SELECT * FROM ({LATEST_READINGS_SQL})
  WHERE status IN ('Normal', 'Abnormal') AND {_COMPLETE})"""

_TRAIN = "CAST('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000"

SPLIT_TRAIN_TEST_SQL = f"""WITH {_LABELLED}
SELECT reading_id, CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END AS split FROM labelled"""

SPLIT_SIZES_SQL = f"""WITH {_LABELLED}
SELECT 'train' AS split, count(*) FILTER (WHERE {_TRAIN}) AS rows FROM labelled
UNION ALL SELECT 'test', count(*) FILTER (WHERE NOT ({_TRAIN})) FROM labelled"""

FEATURE_STDDEVS_SQL = f"""WITH {_LABELLED}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n, stddev_samp({c}) AS stddev FROM labelled" for c in MEASUREMENTS
)

_LINE = "regexp_replace(line, '\\r$', '')"
_FIELDS = f"string_split({_LINE}, ',')"

_CLASSIFIED = f"""lines AS (
  SELECT file_name, line_no, line, {_LINE} AS t, {_FIELDS} AS f FROM reading_files),
cls AS (
  SELECT *,
    regexp_replace(t, '^\\s+|\\s+$', '', 'g') = '' AS is_blank,
    lower(regexp_replace(regexp_replace(regexp_replace(f[1], '^\\x{{FEFF}}', ''), '^\\s+|\\s+$', '', 'g'), '^"(.*)"$', '\\1')) = 'status' AS is_header,
    len(f) = 13 AS count_ok,
    lower(regexp_replace(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g'), '^"(.*)"$', '\\1')) IN ('normal', 'abnormal') AS status_ok,
    list_bool_and(list_transform(f[2:13], lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g') = '' OR lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) = 'nan'
      OR regexp_full_match(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numbers_ok
  FROM lines)"""

QUARANTINE_READING_LINES_SQL = f"""WITH {_CLASSIFIED}
SELECT file_name, line_no, line,
  CASE WHEN NOT count_ok THEN 'field_count' WHEN NOT status_ok THEN 'status' ELSE 'number' END AS reason
FROM cls WHERE NOT is_blank AND NOT is_header AND NOT (count_ok AND status_ok AND numbers_ok)"""

_CELL = "CASE WHEN regexp_replace(f[{i}], '^\\s+|\\s+$', '', 'g') = '' THEN NULL ELSE CAST(regexp_replace(f[{i}], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {c}"

INGEST_READING_FILES_SQL = f"""WITH {_CLASSIFIED}
SELECT file_name, line_no,
  CASE WHEN lower(regexp_replace(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g'), '^"(.*)"$', '\\1')) = 'normal' THEN 'Normal' ELSE 'Abnormal' END AS status,
  {", ".join(_CELL.format(i=i + 2, c=c) for i, c in enumerate(MEASUREMENTS))}
FROM cls WHERE NOT is_blank AND NOT is_header AND count_ok AND status_ok AND numbers_ok"""

READING_CORRECTIONS_SQL = "WITH d AS (SELECT DISTINCT ON (reading_id, ingested_at) * FROM sensor_readings)\n" + "\nUNION ALL ".join(
    f"""SELECT reading_id, ingested_at AS corrected_at, '{c}' AS feature, unit_id, old_value, {c} AS new_value FROM (
  SELECT *, lag({c}) OVER w AS old_value, row_number() OVER w AS nth FROM d WINDOW w AS (PARTITION BY reading_id ORDER BY ingested_at)
) WHERE nth > 1 AND old_value IS DISTINCT FROM {c}"""
    for c in MEASUREMENTS
)

TRAINING_DATA_SHIFT_SQL = f"""
WITH t AS (SELECT * FROM ({INGEST_READING_FILES_SQL}) WHERE {_COMPLETE}),
b AS (SELECT * FROM ({LATEST_READINGS_SQL}) WHERE {_COMPLETE}),
""" + "\nUNION ALL ".join(
    f"""{"v AS (" if c == MEASUREMENTS[0] else ""}SELECT '{c}' AS feature, {c} AS value, 1 AS t, 0 AS b FROM t
UNION ALL SELECT '{c}', {c}, 0, 1 FROM b"""
    for c in MEASUREMENTS
) + """),
r AS (SELECT feature, sum(t) OVER w AS t, sum(b) OVER w AS b FROM v WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, (SELECT count(*) FROM t) AS training_rows, (SELECT count(*) FROM b) AS bulk_rows,
  max(abs(r.t / (SELECT count(*) FROM t) - r.b / (SELECT count(*) FROM b))) AS ks
FROM r GROUP BY feature
"""
