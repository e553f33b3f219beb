"""Plain SQL statements (DuckDB dialect) of what the jobs compute.

Each constant states one job's result over the raw tables, registered as views
under their table names; tests run the statement and compare it with the
Spark job.  The statements are written for clarity, not speed: range
conditions as joins and ``EXISTS``, windows without blocks.  They are built
from shared steps (valid samples, tags, pre-processed series, scores, peaks,
intervals, labels, metrics), each a common table expression.
"""

from __future__ import annotations

from pathlib import Path

# Valid samples with power features: one row per (house, day, phase, id_time).
VALID_SAMPLE_FEATURES = (Path(__file__).parent / "valid_sample_features.sql").read_text()

_DEC = r"^([+-]?)([0-9]+)(?:\.([0-9]*))?$"


def _ticks(x: str) -> str:
    """Decimal seconds text -> exact 100-ns ticks, NULL when not a whole number of ticks."""
    return f"""(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(?:\\.[0-9]*)?')
      AND regexp_full_match(substr(regexp_extract({x}, '{_DEC}', 3), 8), '0*')
    THEN TRY_CAST((CASE WHEN regexp_extract({x}, '{_DEC}', 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(TRY_CAST(regexp_extract({x}, '{_DEC}', 2) AS BIGINT) AS HUGEINT) * 10000000
         + CAST(rpad(substr(regexp_extract({x}, '{_DEC}', 3), 1, 7), 7, '0') AS BIGINT)) AS BIGINT) END)"""


_NUM = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LIT = rf"^([+-]?{_NUM})([+-]{_NUM})i$"


def _re(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_LIT}') THEN CAST(regexp_extract({x}, '{_LIT}', 1) AS DOUBLE) END"


def _im(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_LIT}') THEN CAST(regexp_extract({x}, '{_LIT}', 2) AS DOUBLE) END"


def _fields_all(line: str) -> str:
    """Fields split on commas, blanks trimmed, every trailing empty field dropped."""
    return (
        f"CASE WHEN regexp_replace({line}, '[ ,]+$', '') = '' THEN []::VARCHAR[] "
        f"ELSE list_transform(string_split(regexp_replace({line}, '[ ,]+$', ''), ','), lambda x: trim(x)) END"
    )


# Common steps.  Each is "name AS (...)"; a statement picks the ones it needs in order.
_STEPS: dict[str, str] = {
    "features": f"features AS ({VALID_SAMPLE_FEATURES})",
    "tags": f"""tag_d AS (SELECT DISTINCT house, day, line_no, line FROM tag_lines),
tag_f AS (SELECT house, day, line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM tag_d),
tag_p AS (
  SELECT house, day, line_no AS id_edge, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS appliance_id,
    replace(f[2], '"', '') AS appliance_name,
    {_ticks('f[3]')} AS on_time,
    {_ticks('f[4]')} AS off_time
  FROM tag_f),
tags AS (
  SELECT house, day, id_edge, appliance_id, appliance_name, on_time, off_time FROM tag_p
  WHERE n = 4 AND appliance_id IS NOT NULL AND on_time IS NOT NULL AND off_time IS NOT NULL)""",
    "series": """f1 AS (SELECT house, day, phase, id_time, ticks, real_power_fund AS x FROM features WHERE phase = 1),
sm AS (
  SELECT *, avg(x) OVER (PARTITION BY house, day, phase ORDER BY id_time RANGE BETWEEN CURRENT ROW AND 5 FOLLOWING) AS s
  FROM f1),
kept AS (SELECT house, day, phase, id_time // 6 AS id_time, ticks, x, s FROM sm WHERE id_time % 6 = 0),
series AS (
  SELECT house, day, phase, id_time, ticks, x AS real_power_fund_original, s AS real_power_fund,
    s - lag(s, 1, 0) OVER (PARTITION BY house, day, phase ORDER BY id_time) AS real_power_fund_first_diff
  FROM kept)""",
    "train_tags": """bounds AS (SELECT house, day, min(ticks) AS tmin, max(ticks) AS tmax FROM series GROUP BY house, day),
train_tags AS (
  SELECT t.* FROM tags t JOIN bounds b ON t.house = b.house AND t.day = b.day
  WHERE t.appliance_id <= 38 AND t.on_time <> t.off_time
    AND t.on_time >= b.tmin + 50000000 AND t.off_time <= b.tmax - 50000000)""",
    "windows": """w_on AS (
  SELECT t.house, t.day, t.id_edge,
    list(s.real_power_fund_first_diff ORDER BY s.ticks, s.id_time, s.real_power_fund_first_diff) AS w
  FROM train_tags t JOIN series s ON s.house = t.house AND s.day = t.day
    AND s.ticks > t.on_time - 50000000 AND s.ticks < t.on_time + 50000000
  GROUP BY t.house, t.day, t.id_edge),
w_off AS (
  SELECT t.house, t.day, t.id_edge,
    list(s.real_power_fund_first_diff ORDER BY s.ticks, s.id_time, s.real_power_fund_first_diff) AS w
  FROM train_tags t JOIN series s ON s.house = t.house AND s.day = t.day
    AND s.ticks > t.off_time - 50000000 AND s.ticks < t.off_time + 50000000
  GROUP BY t.house, t.day, t.id_edge),
ew AS (
  SELECT t.house, t.day, t.id_edge, t.appliance_id, t.on_time, t.off_time,
    coalesce(a.w, []::DOUBLE[])[1:10] AS on_window, coalesce(b.w, []::DOUBLE[])[1:10] AS off_window
  FROM train_tags t
  LEFT JOIN w_on a ON a.house = t.house AND a.day = t.day AND a.id_edge = t.id_edge
  LEFT JOIN w_off b ON b.house = t.house AND b.day = t.day AND b.id_edge = t.id_edge)""",
    "signatures": """grp AS (
  SELECT house, appliance_id, count(*) AS n_edges,
    least(min(len(on_window)), 10) AS on_len, least(min(len(off_window)), 10) AS off_len
  FROM sw GROUP BY house, appliance_id),
on_x AS (SELECT house, appliance_id, unnest(range(len(on_window))) AS k, unnest(on_window) AS v FROM sw),
off_x AS (SELECT house, appliance_id, unnest(range(len(off_window))) AS k, unnest(off_window) AS v FROM sw),
on_s AS (
  SELECT x.house, x.appliance_id,
    list(x.m ORDER BY x.k) AS sig, list(CASE WHEN x.n = 1 THEN 'NaN'::DOUBLE ELSE x.vs END ORDER BY x.k) AS var
  FROM (SELECT house, appliance_id, k, avg(v) AS m, var_samp(v) AS vs, count(v) AS n FROM on_x GROUP BY ALL) x
  JOIN grp g ON g.house = x.house AND g.appliance_id = x.appliance_id
  WHERE x.k < g.on_len GROUP BY x.house, x.appliance_id),
off_s AS (
  SELECT x.house, x.appliance_id,
    list(x.m ORDER BY x.k) AS sig, list(CASE WHEN x.n = 1 THEN 'NaN'::DOUBLE ELSE x.vs END ORDER BY x.k) AS var
  FROM (SELECT house, appliance_id, k, avg(v) AS m, var_samp(v) AS vs, count(v) AS n FROM off_x GROUP BY ALL) x
  JOIN grp g ON g.house = x.house AND g.appliance_id = x.appliance_id
  WHERE x.k < g.off_len GROUP BY x.house, x.appliance_id),
sigs AS (
  SELECT g.house, g.appliance_id, g.n_edges,
    coalesce(a.sig, []::DOUBLE[]) AS on_signature, coalesce(b.sig, []::DOUBLE[]) AS off_signature,
    coalesce(a.var, []::DOUBLE[]) AS on_variance, coalesce(b.var, []::DOUBLE[]) AS off_variance
  FROM grp g
  LEFT JOIN on_s a ON a.house = g.house AND a.appliance_id = g.appliance_id
  LEFT JOIN off_s b ON b.house = g.house AND b.appliance_id = g.appliance_id
  WHERE coalesce(a.sig, []::DOUBLE[]) <> coalesce(b.sig, []::DOUBLE[]))""",
    "full": """runs AS (
  SELECT house, day, id_time, ticks,
    list(real_power_fund_first_diff) OVER (PARTITION BY house, day ORDER BY id_time
      ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING) AS w
  FROM series),
full_scores AS (
  SELECT r.house, r.day, g.appliance_id, r.id_time, r.ticks,
    """ + " + ".join(f"(r.w[{p}] - g.on_signature[{p}]) * (r.w[{p}] - g.on_signature[{p}])" for p in range(1, 11)) + """ AS msd_on,
    """ + " + ".join(f"(r.w[{p}] - g.off_signature[{p}]) * (r.w[{p}] - g.off_signature[{p}])" for p in range(1, 11)) + """ AS msd_off
  FROM runs r JOIN sigs g ON g.house = r.house
  WHERE len(r.w) = 10 AND len(g.on_signature) = 10 AND len(g.off_signature) = 10)""",
    "scores": """xs AS (
  SELECT house, day, appliance_id, id_time // 60 AS bin, min(ticks) AS ticks,
    min(msd_on) AS msd_on, min(msd_off) AS msd_off,
    1.0 / (min(msd_on) + 0.01) AS score_on, -1.0 / (min(msd_off) + 0.01) AS score_off
  FROM full_scores GROUP BY house, day, appliance_id, id_time // 60)""",
    "truth": """gt AS (
  SELECT s.house, s.day, s.appliance_id, s.bin, s.ticks, s.score_on, s.score_off,
    CASE WHEN EXISTS (
      SELECT 1 FROM tags t
      WHERE t.house = s.house AND t.day = s.day AND t.appliance_id = s.appliance_id
        AND t.appliance_id <= 38 AND t.on_time <> t.off_time
        AND ((t.on_time <= s.ticks AND s.ticks <= t.off_time)
          OR (abs(s.ticks - t.on_time) < 600000000 AND abs(s.ticks - t.off_time) < 600000000))
    ) THEN 1 ELSE 0 END AS gt
  FROM xs s)""",
    "grid": """ext AS (SELECT house, day, appliance_id, max(score_on) AS mx, min(score_off) AS mn FROM xs GROUP BY ALL),
grid AS (
  SELECT house, day, appliance_id, CAST(i AS INTEGER) AS idx,
    CASE WHEN i = 19 THEN mx ELSE i * mx / 19 END AS thr_on,
    CASE WHEN i = 19 THEN mn ELSE i * mn / 19 END AS thr_off
  FROM ext, range(0, 20) r(i))""",
    "peaks": """pk AS (
  SELECT *, max(score_on) OVER w AS hi_on, min(score_on) OVER w AS lo_on,
    max(score_off) OVER w AS hi_off, min(score_off) OVER w AS lo_off
  FROM xs
  WINDOW w AS (PARTITION BY house, day, appliance_id ORDER BY bin RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
pos0 AS (
  SELECT house, day, appliance_id, bin, ticks, score_on AS score FROM pk
  WHERE score_on = hi_on AND lo_on < hi_on AND score_on >= 0),
neg0 AS (
  SELECT house, day, appliance_id, bin, ticks, score_off AS score FROM pk
  WHERE score_off = lo_off AND lo_off < hi_off AND score_off <= 0)""",
}


def _pairing(grid: str, sfx: str) -> str:
    """Intervals of every threshold pair of ``grid``: merged peaks grouped into runs."""
    return f"""pos{sfx} AS (
  SELECT p.house, p.day, p.appliance_id, g.idx, p.ticks, p.bin, p.score FROM pos0 p
  JOIN {grid} g ON g.house = p.house AND g.day = p.day AND g.appliance_id = p.appliance_id
  WHERE p.score >= g.thr_on),
neg{sfx} AS (
  SELECT p.house, p.day, p.appliance_id, g.idx, p.ticks, p.bin, p.score FROM neg0 p
  JOIN {grid} g ON g.house = p.house AND g.day = p.day AND g.appliance_id = p.appliance_id
  WHERE p.score <= g.thr_off),
ev{sfx} AS (
  SELECT *, 0 AS neg FROM pos{sfx} UNION ALL SELECT *, 1 AS neg FROM neg{sfx}),
ev{sfx}b AS (
  SELECT *, CASE WHEN neg = 0 AND coalesce(lag(neg) OVER o, 1) = 1 THEN 1 ELSE 0 END AS st
  FROM ev{sfx} WINDOW o AS (PARTITION BY house, day, appliance_id, idx ORDER BY ticks, neg, bin)),
ev{sfx}c AS (
  SELECT *, sum(st) OVER (PARTITION BY house, day, appliance_id, idx ORDER BY ticks, neg, bin
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid
  FROM ev{sfx}b),
iv{sfx} AS (
  SELECT house, day, appliance_id, idx, on_ticks, off_ticks FROM (
    SELECT house, day, appliance_id, idx,
      arg_min(ticks, (-score, ticks)) FILTER (WHERE neg = 0) AS on_ticks,
      arg_min(ticks, (score, ticks)) FILTER (WHERE neg = 1) AS off_ticks
    FROM ev{sfx}c WHERE gid > 0 GROUP BY house, day, appliance_id, idx, gid)
  WHERE off_ticks IS NOT NULL)"""


def _labels(grid: str, sfx: str) -> str:
    """Steps of every threshold pair with the truth and the predicted label."""
    return f"""lab{sfx} AS (
  SELECT s.house, s.day, s.appliance_id, g.idx, s.bin, s.ticks, s.score_on, s.score_off, s.gt,
    CASE WHEN EXISTS (
      SELECT 1 FROM iv{sfx} v
      WHERE v.house = s.house AND v.day = s.day AND v.appliance_id = s.appliance_id AND v.idx = g.idx
        AND ((v.on_ticks <= s.ticks AND s.ticks <= v.off_ticks)
          OR (abs(s.ticks - v.on_ticks) < 600000000 AND abs(s.ticks - v.off_ticks) < 600000000))
    ) THEN 1 ELSE 0 END AS pred
  FROM gt s JOIN {grid} g ON g.house = s.house AND g.day = s.day AND g.appliance_id = s.appliance_id)"""


def _confusion(grid: str, sfx: str) -> str:
    """Counts and metrics per threshold pair."""
    return f"""cnt{sfx} AS (
  SELECT house, day, appliance_id, idx, count(*) AS n,
    sum(CASE WHEN pred <> gt THEN 1 ELSE 0 END) AS n_err,
    sum(CASE WHEN pred = 1 AND gt = 1 THEN 1 ELSE 0 END) AS n_tp,
    sum(gt) AS n_gt, sum(pred) AS n_pred,
    min(score_on) FILTER (WHERE pred = 1 AND gt = 1) AS tp_on,
    max(score_off) FILTER (WHERE pred = 1 AND gt = 1) AS tp_off
  FROM lab{sfx} GROUP BY house, day, appliance_id, idx),
conf{sfx} AS (
  SELECT c.house, c.day, c.appliance_id, c.idx, g.thr_on, g.thr_off,
    c.n_err / c.n AS hl,
    CASE WHEN c.n_tp > 0 THEN c.n_tp / c.n_gt ELSE 0.0 END AS sensitivity,
    CASE WHEN c.n_tp > 0 THEN c.n_tp / c.n_pred ELSE 0.0 END AS precision,
    c.n_gt / c.n AS hl0,
    coalesce(c.tp_on, 0.0) AS tp_thr_on, coalesce(c.tp_off, 0.0) AS tp_thr_off,
    (c.n_err = c.n_gt OR c.n_tp = 0) AS useless
  FROM cnt{sfx} c JOIN {grid} g ON g.house = c.house AND g.day = c.day AND g.appliance_id = c.appliance_id
    AND g.idx = c.idx)"""


_EVAL = _pairing("grid", "") + ",\n" + _labels("grid", "") + ",\n" + _confusion("grid", "")

_SWEEP = """swept AS (
  SELECT * FROM (
    SELECT *, coalesce(sum(CASE WHEN useless THEN 1 ELSE 0 END) OVER (
      PARTITION BY house, day, appliance_id ORDER BY idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops
    FROM conf)
  WHERE stops = 0),
best AS (
  SELECT k.house, k.day, k.appliance_id, b.idx, b.thr_on, b.thr_off, b.hl, b.sensitivity, b.precision, b.hl0,
    CASE WHEN b.hl0 <> 0 THEN b.hl / b.hl0 END AS hl_ratio
  FROM (SELECT DISTINCT house, day, appliance_id FROM swept) k
  LEFT JOIN (
    SELECT house, day, appliance_id, arg_min(idx, (hl, idx)) AS idx, arg_min(thr_on, (hl, idx)) AS thr_on,
      arg_min(thr_off, (hl, idx)) AS thr_off, min(hl) AS hl, arg_min(sensitivity, (hl, idx)) AS sensitivity,
      arg_min(precision, (hl, idx)) AS precision, arg_min(hl0, (hl, idx)) AS hl0
    FROM swept WHERE NOT useless GROUP BY house, day, appliance_id) b
  ON b.house = k.house AND b.day = k.day AND b.appliance_id = k.appliance_id)"""


def _with(steps: list[str], select: str, extra: list[str] = ()) -> str:
    return "WITH " + ",\n".join([_STEPS[s] for s in steps] + list(extra)) + "\n" + select


_TRAINED = ["features", "tags", "series", "train_tags", "windows"]
_SW_ALL = "sw AS (SELECT * FROM ew)"
_SCORED = _TRAINED + ["signatures", "full", "scores"]


def _scored(select: str, extra: list[str] = (), steps: list[str] = ()) -> str:
    return _with(_TRAINED, select, [_SW_ALL, _STEPS["signatures"], _STEPS["full"], _STEPS["scores"]]
                 + [_STEPS[s] for s in steps] + list(extra))


# ---- statements, one per job ------------------------------------------------

FEATURE_TABLE = VALID_SAMPLE_FEATURES

TAG_TABLE = _with(["tags"], "SELECT * FROM tags")

MULTI_DAY_FEATURE_TABLE = _with(
    ["features"],
    """SELECT house, day, phase,
  row_number() OVER (PARTITION BY house, phase ORDER BY CAST(regexp_extract(day, '_([0-9]+)$', 1) AS BIGINT), day, id_time) - 1
    AS id_time,
  ticks, v_fund, v_h1, v_h2, v_h3, v_h4, v_h5, i_fund, i_h1, i_h2, i_h3, i_h4, i_h5,
  power_fund, power_h1, power_h2, power_h3, power_h4, power_h5, real_power_fund, app_power_fund, net_power,
  real_power, reac_power, app_power, power_factor_fund
FROM features""",
)

MULTI_DAY_TAG_TABLE = _with(
    ["tags"],
    """SELECT house, day,
  row_number() OVER (PARTITION BY house ORDER BY CAST(regexp_extract(day, '_([0-9]+)$', 1) AS BIGINT), day, id_edge) - 1
    AS id_edge,
  appliance_id, appliance_name, on_time, off_time
FROM tags""",
)

PREPROCESSED_SERIES = _with(["features", "series"], "SELECT * FROM series")

LATEST_UPLOAD_PER_FOLDER = """SELECT house, day,
  arg_max(recording_id, (uploaded_at, recording_id)) AS recording_id,
  max(uploaded_at) AS uploaded_at,
  arg_max(phases, (uploaded_at, recording_id)) AS phases,
  count(*) AS n_uploads,
  epoch(max(uploaded_at)) - epoch(arg_max(started_at, (uploaded_at, recording_id))) > 86400 AS late,
  nullif(regexp_replace(arg_max_null(operator_note, (uploaded_at, recording_id)), '^\\s+|\\s+$', '', 'g'), '')
    AS operator_note
FROM recordings GROUP BY house, day"""

FOLDERS_UPLOADED_AFTER_MIDPOINT = """WITH c AS (
  SELECT make_timestamp((epoch_us(min(uploaded_at)) + epoch_us(max(uploaded_at))) // 2) AS cutoff FROM recordings)
SELECT r.house, r.day,
  CASE WHEN bool_or(r.uploaded_at <= c.cutoff) THEN 'resent' ELSE 'new' END AS reason,
  max(r.uploaded_at) AS latest_upload
FROM recordings r, c
GROUP BY r.house, r.day, c.cutoff
HAVING bool_or(r.uploaded_at > c.cutoff)"""

APPLIANCES_TO_PREDICT = """SELECT house, appliance_id, count(*) AS n_slots, min(ts_sec) AS first_ts_sec,
  max(ts_sec) AS last_ts_sec
FROM submission_slots GROUP BY house, appliance_id"""

USABLE_EDGES_PER_APPLIANCE = _with(
    ["tags"],
    """SELECT house, appliance_id, count(*) AS n_edges, count(DISTINCT day) AS n_days
FROM tags WHERE appliance_id <= 38 AND on_time <> off_time GROUP BY house, appliance_id""",
)

APPLIANCES_SEEN = _with(
    ["tags"],
    """SELECT house, appliance_id, bool_or(src = 't') AS in_tags, bool_or(src = 's') AS in_submission
FROM (SELECT house, appliance_id, 't' AS src FROM tags
      UNION ALL SELECT house, appliance_id, 's' AS src FROM submission_slots)
GROUP BY house, appliance_id""",
)

VALIDATION_SPLIT = (
    "WITH "
    + _STEPS["tags"]
    + """,
md AS (
  SELECT house, appliance_id,
    row_number() OVER (PARTITION BY house ORDER BY CAST(regexp_extract(day, '_([0-9]+)$', 1) AS BIGINT), day, id_edge) - 1
      AS id_edge
  FROM tags),
pos AS (
  SELECT house, id_edge, appliance_id,
    row_number() OVER (PARTITION BY house, appliance_id ORDER BY id_edge) AS pos,
    count(*) OVER (PARTITION BY house, appliance_id) AS n
  FROM md)
SELECT house, id_edge, appliance_id, pos,
  CASE WHEN pos <= round(0.8 * n) THEN 'train' ELSE 'validation' END AS split
FROM pos"""
)

FOLDER_LAYOUT = """WITH a AS (
  SELECT house, day, phase, line_no, 'voltage' AS k FROM voltage_lines
  UNION ALL SELECT house, day, phase, line_no, 'current' FROM current_lines
  UNION ALL SELECT house, day, phase, line_no, 'ticks' FROM tick_lines
  UNION ALL SELECT house, day, NULL, line_no, 'tags' FROM tag_lines)
SELECT house, day, to_timestamp(CAST(regexp_extract(day, '_([0-9]+)$', 1) AS BIGINT))::TIMESTAMP AS day_start,
  bool_or(k = 'voltage') AS has_voltage, bool_or(k = 'current') AS has_current,
  bool_or(k = 'ticks') AS has_ticks, bool_or(k = 'tags') AS has_tags,
  CAST(count(DISTINCT phase) FILTER (WHERE k <> 'tags') AS INTEGER) AS phases,
  count(DISTINCT line_no) FILTER (WHERE k = 'ticks' AND phase = 1) AS n_ticks
FROM a GROUP BY house, day"""

INDEXED_VOLTAGE_FIELDS = f"""SELECT house, day, phase, line_no AS idx, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT DISTINCT house, day, phase, line_no, line FROM voltage_lines) v,
LATERAL (SELECT {_fields_all('v.line')} AS f)"""

CURRENT_AS_COMPLEX = f"""WITH c AS (
  SELECT house, day, phase, line_no, {_fields_all('line')} AS f
  FROM (SELECT DISTINCT house, day, phase, line_no, line FROM current_lines)),
p AS (
  SELECT house, day, phase, line_no, len(f) AS n,
    list_transform(f, lambda x: {{'re': {_re('x')}, 'im': {_im('x')}}}) AS z
  FROM c)
SELECT house, day, phase, line_no,
  z[1] AS i_fund, z[2] AS i_h1, z[3] AS i_h2, z[4] AS i_h3, z[5] AS i_h4, z[6] AS i_h5
FROM p WHERE n = 6 AND list_count(list_filter(z, lambda e: e.re IS NOT NULL AND e.im IS NOT NULL)) = 6"""

VOLTAGE_LITERAL_PARTS = f"""WITH v AS (
  SELECT house, day, phase, line_no, {_fields_all('line')} AS f
  FROM (SELECT DISTINCT house, day, phase, line_no, line FROM voltage_lines)),
x AS (SELECT house, day, phase, line_no, unnest(range(len(f))) AS pos, unnest(f) AS s FROM v)
SELECT house, day, phase, line_no, CAST(pos AS INTEGER) AS pos, {_re('s')} AS re, {_im('s')} AS im,
  {_re('s')} IS NOT NULL AS ok
FROM x"""

EXACT_TICKS = f"""SELECT house, day, phase, line_no, {_ticks('trim(line)')} AS ticks, {_ticks('trim(line)')} IS NOT NULL AS exact
FROM (SELECT DISTINCT house, day, phase, line_no, line FROM tick_lines)"""

ASSEMBLED_SAMPLES = _with(
    ["features"],
    "SELECT house, day, phase, id_time, ticks, v_fund, v_h1, v_h2, v_h3, v_h4, v_h5, "
    "i_fund, i_h1, i_h2, i_h3, i_h4, i_h5 FROM features",
)

POWER_FEATURES = _with(
    ["features"],
    "SELECT house, day, phase, id_time, power_fund, power_h1, power_h2, power_h3, power_h4, power_h5, "
    "real_power_fund, app_power_fund, net_power, real_power, reac_power, app_power, power_factor_fund FROM features",
)

FUNDAMENTAL_ARITHMETIC = _with(
    ["features"],
    """SELECT house, day, phase, id_time,
  {'re': v_fund.re + i_fund.re, 'im': v_fund.im + i_fund.im} AS sum,
  {'re': v_fund.re - i_fund.re, 'im': v_fund.im - i_fund.im} AS diff,
  {'re': v_fund.re * i_fund.re - v_fund.im * i_fund.im, 'im': v_fund.re * i_fund.im + v_fund.im * i_fund.re} AS prod,
  {'re': v_fund.re * i_fund.re + v_fund.im * i_fund.im, 'im': v_fund.im * i_fund.re - v_fund.re * i_fund.im} AS prod_conj,
  {'re': v_fund.re, 'im': -v_fund.im} AS conj_x,
  sqrt(v_fund.re * v_fund.re + v_fund.im * v_fund.im) AS abs_x,
  v_fund.re AS re_x, v_fund.im AS im_x,
  CASE WHEN i_fund.re <> 0 THEN {'re': v_fund.re / i_fund.re, 'im': v_fund.im / i_fund.re} END AS quot
FROM features""",
)

HARMONIC_ARRAYS = _with(
    ["features"],
    """SELECT a.house, a.day, a.phase, a.id_time,
  list_transform(range(1, CAST(least(6, 1 + a.id_time % 6) AS BIGINT) + 1),
    lambda k: {'re': [a.v_fund, a.v_h1, a.v_h2, a.v_h3, a.v_h4, a.v_h5][k].re
                     + [b.i_fund, b.i_h1, b.i_h2, b.i_h3, b.i_h4, b.i_h5][k].re,
               'im': [a.v_fund, a.v_h1, a.v_h2, a.v_h3, a.v_h4, a.v_h5][k].im
                     + [b.i_fund, b.i_h1, b.i_h2, b.i_h3, b.i_h4, b.i_h5][k].im}) AS sum_arr,
  list_transform([a.v_fund, a.v_h1, a.v_h2, a.v_h3, a.v_h4, a.v_h5],
    lambda e: CASE WHEN a.v_fund.re <> 0 THEN {'re': e.re / a.v_fund.re, 'im': e.im / a.v_fund.re} END) AS div_arr
FROM features a JOIN features b
  ON b.house = a.house AND b.day = a.day AND b.phase = a.phase AND b.id_time = a.id_time + 1""",
)

RECIPROCAL_APPARENT_POWER = _with(
    ["features"],
    "SELECT house, day, phase, id_time, CASE WHEN app_power + 0.01 <> 0 THEN 1.0 / (app_power + 0.01) END AS recip "
    "FROM features",
)

FORWARD_MOVING_AVERAGE = _with(
    ["features"],
    """SELECT house, day, phase, id_time, real_power_fund AS x_original,
  avg(real_power_fund) OVER (PARTITION BY house, day, phase ORDER BY id_time
    RANGE BETWEEN CURRENT ROW AND 5 FOLLOWING) AS smoothed
FROM features""",
)

FIRST_DIFFERENCE = _with(
    ["features"],
    """SELECT house, day, phase, id_time, real_power_fund AS x,
  real_power_fund - lag(real_power_fund, 1, 0) OVER (PARTITION BY house, day, phase ORDER BY id_time) AS first_diff
FROM features""",
)

EVERY_SIXTH_SAMPLE = _with(
    ["features"],
    "SELECT house, day, phase, id_time // 6 AS id_time, ticks, real_power_fund AS x FROM features "
    "WHERE id_time % 6 = 0",
)

ZIPPED_LINES = """SELECT v.house, v.day, v.phase, v.line_no, v.line || ', ' || c.line AS text
FROM (SELECT DISTINCT house, day, phase, line_no, line FROM voltage_lines) v
JOIN (SELECT DISTINCT house, day, phase, line_no, line FROM current_lines) c
  ON c.house = v.house AND c.day = v.day AND c.phase = v.phase AND c.line_no = v.line_no"""

EARLY_RAMP_DISTANCE = _with(
    ["features"],
    """SELECT house, day, phase, CAST(count(*) AS INTEGER) AS n,
  sum((real_power_fund - 10.0 * (r - 1)) * (real_power_fund - 10.0 * (r - 1))) AS msd
FROM (SELECT *, row_number() OVER (PARTITION BY house, day, phase ORDER BY ticks, id_time) AS r FROM features)
WHERE r <= 8 GROUP BY house, day, phase""",
)

SERIES_SUMMARY = _with(
    ["features"],
    """SELECT house, day, phase, count(*) AS n_rows, min(ticks) AS min_ticks, max(ticks) AS max_ticks,
  sum(real_power_fund) AS sum_real_power_fund, min(real_power_fund) AS min_real_power_fund,
  max(real_power_fund) AS max_real_power_fund, avg(real_power_fund) AS mean_real_power_fund
FROM features GROUP BY house, day, phase""",
)

TOP_POWER_SAMPLES = _with(
    ["features"],
    """SELECT house, CAST(rank AS INTEGER) AS rank, day, phase, id_time, ticks, real_power_fund FROM (
  SELECT *, row_number() OVER (PARTITION BY house ORDER BY real_power_fund DESC, ticks, day, phase, id_time) AS rank
  FROM features)
WHERE rank <= 10""",
)

TRAINING_TAGS = _with(_TRAINED[:4], "SELECT * FROM train_tags")

TAGS_INSIDE_SIGNAL = _with(
    ["features", "tags", "series"],
    """SELECT t.house, t.day, t.id_edge, t.appliance_id, t.on_time, t.off_time
FROM tags t JOIN (SELECT house, day, min(ticks) AS tmin, max(ticks) AS tmax FROM series GROUP BY house, day) b
  ON b.house = t.house AND b.day = t.day
WHERE t.on_time >= b.tmin + 50000000 AND t.off_time <= b.tmax - 50000000""",
)

TAGS_WITH_ROOM_IN_ROWS = _with(
    ["features", "tags", "series"],
    """SELECT t.house, t.day, t.id_edge, t.appliance_id, t.on_time, t.off_time
FROM tags t
JOIN (SELECT house, day, ticks AS lo FROM (
        SELECT house, day, ticks, row_number() OVER (PARTITION BY house, day ORDER BY ticks) AS r FROM series)
      WHERE r = 6) a ON a.house = t.house AND a.day = t.day
JOIN (SELECT house, day, ticks AS hi FROM (
        SELECT house, day, ticks, row_number() OVER (PARTITION BY house, day ORDER BY ticks DESC) AS r FROM series)
      WHERE r = 5) b ON b.house = t.house AND b.day = t.day
WHERE t.on_time > a.lo AND t.off_time < b.hi""",
)

EDGE_WINDOWS = _with(_TRAINED, "SELECT * FROM ew")

EDGE_SIGNATURES = _with(_TRAINED, "SELECT * FROM sigs", [_SW_ALL, _STEPS["signatures"]])

_SW_WANTED = """sw AS (
  SELECT * FROM ew WHERE (house, appliance_id) IN (SELECT DISTINCT house, appliance_id FROM submission_slots))"""

SUBMISSION_MEAN_SIGNATURES = _with(
    _TRAINED,
    "SELECT house, appliance_id, n_edges, on_signature, off_signature FROM sigs",
    [_SW_WANTED, _STEPS["signatures"]],
)

SIGNATURES_TO_PREDICT = _with(
    _TRAINED,
    """SELECT house, appliance_id, n_edges, on_signature, off_signature FROM sigs
WHERE (house, appliance_id) IN (SELECT DISTINCT house, appliance_id FROM submission_slots)""",
    [_SW_ALL, _STEPS["signatures"]],
)

FULL_RATE_DISTANCES = _with(
    _TRAINED, "SELECT * FROM full_scores", [_SW_ALL, _STEPS["signatures"], _STEPS["full"]]
)

NORMALIZED_SCORES = _with(
    _TRAINED,
    """SELECT house, day, appliance_id, id_time, ticks, msd_on, msd_off, score_on, score_off,
  score_on - score_off AS delta_score
FROM (
  SELECT *,
    1.0 - CASE WHEN max(msd_on) OVER k <> min(msd_on) OVER k
      THEN (msd_on - min(msd_on) OVER k) / (max(msd_on) OVER k - min(msd_on) OVER k) END AS score_on,
    1.0 - CASE WHEN max(msd_off) OVER k <> min(msd_off) OVER k
      THEN (msd_off - min(msd_off) OVER k) / (max(msd_off) OVER k - min(msd_off) OVER k) END AS score_off
  FROM full_scores
  WINDOW k AS (PARTITION BY house, day, appliance_id))""",
    [_SW_ALL, _STEPS["signatures"], _STEPS["full"]],
)

NORMALIZED_SCORE_BINS = NORMALIZED_SCORES.replace(
    """SELECT house, day, appliance_id, id_time, ticks, msd_on, msd_off, score_on, score_off,
  score_on - score_off AS delta_score
FROM (""",
    """SELECT house, day, appliance_id, id_time // 60 AS bin, min(ticks) AS ticks,
  max(score_on) AS score_on, max(score_off) AS score_off, min(msd_on) AS msd_on, min(msd_off) AS msd_off,
  max(score_on) - max(score_off) AS delta_score,
  1.0 / (min(msd_on) + 0.01) AS recip_on, -1.0 / (min(msd_off) + 0.01) AS recip_neg_off
FROM (""",
).replace(
    "WINDOW k AS (PARTITION BY house, day, appliance_id))",
    "WINDOW k AS (PARTITION BY house, day, appliance_id))\nGROUP BY house, day, appliance_id, id_time // 60",
)

BINNED_SCORES = _scored("SELECT * FROM xs")

POSITIVE_PEAKS = _scored(
    "SELECT house, day, appliance_id, bin, ticks, score AS score_on FROM pos0", steps=["peaks"]
)

NEGATIVE_PEAKS = _scored(
    "SELECT house, day, appliance_id, bin, ticks, score AS score_off FROM neg0", steps=["peaks"]
)

UNIFORM_THRESHOLDS = _scored("SELECT * FROM grid", steps=["grid"])

PREDICTED_INTERVALS = _scored("SELECT * FROM iv", steps=["grid", "peaks"], extra=[_pairing("grid", "")])

GROUND_TRUTH_STEPS = _scored("SELECT * FROM gt", steps=["truth"])

_EVAL_STEPS = ["truth", "grid", "peaks"]

PREDICTED_LABELS = _scored(
    "SELECT house, day, appliance_id, idx, bin, ticks, gt, pred FROM lab",
    steps=_EVAL_STEPS,
    extra=[_pairing("grid", ""), _labels("grid", "")],
)

CONFUSION_METRICS = _scored(
    "SELECT house, day, appliance_id, idx, thr_on, thr_off, hl, sensitivity, precision, hl0 FROM conf",
    steps=_EVAL_STEPS,
    extra=[_EVAL],
)

TRUE_POSITIVE_THRESHOLDS = _scored(
    "SELECT house, day, appliance_id, idx, tp_thr_on, tp_thr_off, hl, sensitivity, precision FROM conf",
    steps=_EVAL_STEPS,
    extra=[_EVAL],
)

THRESHOLD_SWEEP = _scored(
    "SELECT house, day, appliance_id, idx, thr_on, thr_off, hl, sensitivity, precision, hl0 FROM swept",
    steps=_EVAL_STEPS,
    extra=[_EVAL, _SWEEP],
)

BEST_THRESHOLDS = _scored("SELECT * FROM best", steps=_EVAL_STEPS, extra=[_EVAL, _SWEEP])

MACRO_AVERAGES = _scored(
    """SELECT house, day, count(*) AS n_appliances, avg(hl) AS mean_hl, avg(hl0) AS mean_hl0,
  avg(sensitivity) AS mean_sensitivity, avg(precision) AS mean_precision,
  CASE WHEN avg(hl0) <> 0 THEN avg(hl) / avg(hl0) END AS ratio
FROM best WHERE hl IS NOT NULL GROUP BY house, day""",
    steps=_EVAL_STEPS,
    extra=[_EVAL, _SWEEP],
)

_GRID0 = """grid0 AS (
  SELECT DISTINCT house, day, appliance_id, 0 AS idx, 0.0 AS thr_on, 0.0 AS thr_off FROM xs)"""
_GRID1 = """grid1 AS (
  SELECT house, day, appliance_id, 1 AS idx, tp_thr_on AS thr_on, tp_thr_off AS thr_off FROM conf_a)"""

TWO_THRESHOLD_RUN = _scored(
    """SELECT house, day, appliance_id, idx, thr_on, thr_off, hl, sensitivity, precision, hl0 FROM conf_a
UNION ALL
SELECT house, day, appliance_id, idx, thr_on, thr_off, hl, sensitivity, precision, hl0 FROM conf_b""",
    steps=["truth", "peaks"],
    extra=[
        _GRID0,
        _pairing("grid0", "_a"),
        _labels("grid0", "_a"),
        _confusion("grid0", "_a"),
        _GRID1,
        _pairing("grid1", "_b"),
        _labels("grid1", "_b"),
        _confusion("grid1", "_b"),
    ],
)

_NAMES = """names AS (
  SELECT house, day, appliance_id, arg_min(appliance_name, id_edge) AS appliance_name
  FROM tags GROUP BY house, day, appliance_id)"""

BEST_RESULT_REPORT = _scored(
    """SELECT b.house, b.day, b.appliance_id, n.appliance_name, b.thr_on, b.thr_off, b.hl, b.sensitivity,
  b.precision, b.hl0, b.hl_ratio
FROM best b LEFT JOIN names n ON n.house = b.house AND n.day = b.day AND n.appliance_id = b.appliance_id""",
    steps=_EVAL_STEPS,
    extra=[_EVAL, _SWEEP, _NAMES],
)

STORED_SCORE_TABLES = _scored(
    """SELECT 'full' AS kind, house, day, appliance_id, id_time AS bin, ticks, msd_on, msd_off,
  CAST(NULL AS DOUBLE) AS score_on, CAST(NULL AS DOUBLE) AS score_off
FROM full_scores
UNION ALL
SELECT 'downsampled', house, day, appliance_id, bin, ticks, msd_on, msd_off, score_on, score_off FROM xs""",
)

NEAREST_SAMPLE_TO_ON_TIME = _with(
    ["features", "tags"],
    """SELECT t.house, t.day, t.id_edge, t.on_time,
  arg_min(s.id_time, (abs(s.ticks - t.on_time), s.ticks, s.id_time)) AS id_time,
  arg_min(s.ticks, (abs(s.ticks - t.on_time), s.ticks, s.id_time)) AS ticks
FROM tags t LEFT JOIN (SELECT house, day, id_time, ticks FROM features WHERE phase = 1) s
  ON s.house = t.house AND s.day = t.day
GROUP BY t.house, t.day, t.id_edge, t.on_time""",
)

_COUNT_WINDOWS = """p1 AS (SELECT * FROM features WHERE phase = 1),
lo AS (SELECT house, day, ticks AS lo FROM (
  SELECT house, day, ticks, row_number() OVER (PARTITION BY house, day ORDER BY ticks) AS r FROM p1) WHERE r = 6),
hi AS (SELECT house, day, ticks AS hi FROM (
  SELECT house, day, ticks, row_number() OVER (PARTITION BY house, day ORDER BY ticks DESC) AS r FROM p1) WHERE r = 5),
ok AS (
  SELECT t.* FROM tags t JOIN lo a ON a.house = t.house AND a.day = t.day JOIN hi b ON b.house = t.house AND b.day = t.day
  WHERE t.on_time > a.lo AND t.off_time < b.hi),
near AS (
  SELECT t.house, t.day, t.id_edge, t.appliance_id,
    arg_min(s.id_time, (abs(s.ticks - t.on_time), s.ticks, s.id_time)) AS n_on,
    arg_min(s.id_time, (abs(s.ticks - t.off_time), s.ticks, s.id_time)) AS n_off
  FROM ok t JOIN p1 s ON s.house = t.house AND s.day = t.day
  GROUP BY t.house, t.day, t.id_edge, t.appliance_id),
cw AS (
  SELECT n.house, n.day, n.id_edge, n.appliance_id,
    (SELECT list(s.power_fund ORDER BY s.id_time) FROM p1 s
      WHERE s.house = n.house AND s.day = n.day AND s.id_time > n.n_on - 5 AND s.id_time < n.n_on + 4) AS on_window,
    (SELECT list(s.power_fund ORDER BY s.id_time) FROM p1 s
      WHERE s.house = n.house AND s.day = n.day AND s.id_time > n.n_off - 5 AND s.id_time < n.n_off + 4) AS off_window
  FROM near n),
cwin AS (SELECT * FROM cw WHERE len(on_window) = 8 AND len(off_window) = 8)"""

COUNT_WINDOWS = _with(["features", "tags"], "SELECT * FROM cwin", [_COUNT_WINDOWS])

_COMPLEX_MEANS = """ex AS (
  SELECT house, appliance_id, 'on' AS side, unnest(range(8)) AS k, unnest(on_window) AS v FROM cwin
  UNION ALL
  SELECT house, appliance_id, 'off', unnest(range(8)), unnest(off_window) FROM cwin),
pm AS (SELECT house, appliance_id, side, k, {'re': avg(v.re), 'im': avg(v.im)} AS m FROM ex GROUP BY ALL)"""

COMPLEX_SIGNATURES = _with(
    ["features", "tags"],
    """SELECT g.house, g.appliance_id, g.n_edges,
  (SELECT list(m ORDER BY k) FROM pm WHERE pm.house = g.house AND pm.appliance_id = g.appliance_id AND side = 'on')
    AS on_signature,
  (SELECT list(m ORDER BY k) FROM pm WHERE pm.house = g.house AND pm.appliance_id = g.appliance_id AND side = 'off')
    AS off_signature
FROM (SELECT house, appliance_id, count(*) AS n_edges FROM cwin GROUP BY house, appliance_id) g""",
    [_COUNT_WINDOWS, _COMPLEX_MEANS],
)
