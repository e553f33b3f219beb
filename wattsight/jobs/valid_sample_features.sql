-- Feature table of every valid sample, in plain SQL (DuckDB dialect): the
-- statement of its result that the Spark ingestion is tested against.
WITH
v_lines AS (SELECT DISTINCT house, day, phase, line_no, line FROM voltage_lines),
i_lines AS (SELECT DISTINCT house, day, phase, line_no, line FROM current_lines),
t_lines AS (SELECT DISTINCT house, day, phase, line_no, line FROM tick_lines),
v_split AS (
  SELECT house, day, phase, line_no,
         list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM v_lines
),
i_split AS (
  SELECT house, day, phase, line_no,
         list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM i_lines
),
v_fields AS (
  SELECT house, day, phase, line_no,
         CASE WHEN len(f) > 1 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f
  FROM v_split
),
i_fields AS (
  SELECT house, day, phase, line_no,
         CASE WHEN len(f) > 1 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f
  FROM i_split
),
v_parsed AS (
  SELECT house, day, phase, line_no,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([+-](?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)i')
      THEN {'re': CAST(regexp_extract(x, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([+-](?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)i$', 1) AS DOUBLE),
            'im': CAST(regexp_extract(x, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([+-](?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)i$', 2) AS DOUBLE)}
      END) AS p
  FROM v_fields
),
i_parsed AS (
  SELECT house, day, phase, line_no,
    list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([+-](?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)i')
      THEN {'re': CAST(regexp_extract(x, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([+-](?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)i$', 1) AS DOUBLE),
            'im': CAST(regexp_extract(x, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([+-](?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)i$', 2) AS DOUBLE)}
      END) AS p
  FROM i_fields
),
v_ok AS (SELECT * FROM v_parsed WHERE len(p) = 6 AND list_count(p) = 6),
i_ok AS (SELECT * FROM i_parsed WHERE len(p) = 6 AND list_count(p) = 6),
t_text AS (
  SELECT house, day, phase, line_no, trim(line) AS s FROM t_lines
),
t_ok AS (
  SELECT house, day, phase, line_no,
    (CASE WHEN regexp_extract(s, '^([+-]?)([0-9]{1,11})(?:\.([0-9]*))?$', 1) = '-' THEN -1 ELSE 1 END)
    * (CAST(regexp_extract(s, '^([+-]?)([0-9]{1,11})(?:\.([0-9]*))?$', 2) AS BIGINT) * 10000000
       + CAST(rpad(substr(regexp_extract(s, '^([+-]?)([0-9]{1,11})(?:\.([0-9]*))?$', 3), 1, 7), 7, '0') AS BIGINT)) AS ticks
  FROM t_text
  WHERE regexp_full_match(s, '[+-]?[0-9]{1,11}(?:\.[0-9]*)?')
    AND regexp_full_match(substr(regexp_extract(s, '^([+-]?)([0-9]{1,11})(?:\.([0-9]*))?$', 3), 8), '0*')
),
samples AS (
  SELECT v.house, v.day, v.phase, v.line_no AS id_time, t.ticks,
    v.p[1] AS v_fund, v.p[2] AS v_h1, v.p[3] AS v_h2, v.p[4] AS v_h3, v.p[5] AS v_h4, v.p[6] AS v_h5,
    i.p[1] AS i_fund, i.p[2] AS i_h1, i.p[3] AS i_h2, i.p[4] AS i_h3, i.p[5] AS i_h4, i.p[6] AS i_h5
  FROM v_ok v
  JOIN i_ok i USING (house, day, phase, line_no)
  JOIN t_ok t USING (house, day, phase, line_no)
),
powered AS (
  SELECT *,
    {'re': v_fund.re * i_fund.re + v_fund.im * i_fund.im, 'im': v_fund.im * i_fund.re - v_fund.re * i_fund.im} AS power_fund,
    {'re': v_h1.re * i_h1.re + v_h1.im * i_h1.im, 'im': v_h1.im * i_h1.re - v_h1.re * i_h1.im} AS power_h1,
    {'re': v_h2.re * i_h2.re + v_h2.im * i_h2.im, 'im': v_h2.im * i_h2.re - v_h2.re * i_h2.im} AS power_h2,
    {'re': v_h3.re * i_h3.re + v_h3.im * i_h3.im, 'im': v_h3.im * i_h3.re - v_h3.re * i_h3.im} AS power_h3,
    {'re': v_h4.re * i_h4.re + v_h4.im * i_h4.im, 'im': v_h4.im * i_h4.re - v_h4.re * i_h4.im} AS power_h4,
    {'re': v_h5.re * i_h5.re + v_h5.im * i_h5.im, 'im': v_h5.im * i_h5.re - v_h5.re * i_h5.im} AS power_h5
  FROM samples
),
netted AS (
  SELECT *,
    {'re': power_fund.re + power_h1.re + power_h2.re + power_h3.re + power_h4.re + power_h5.re,
     'im': power_fund.im + power_h1.im + power_h2.im + power_h3.im + power_h4.im + power_h5.im} AS net_power
  FROM powered
)
SELECT house, day, phase, id_time, ticks,
  v_fund, v_h1, v_h2, v_h3, v_h4, v_h5, i_fund, i_h1, i_h2, i_h3, i_h4, i_h5,
  power_fund, power_h1, power_h2, power_h3, power_h4, power_h5,
  power_fund.re AS real_power_fund,
  sqrt(power_fund.re * power_fund.re + power_fund.im * power_fund.im) AS app_power_fund,
  net_power,
  net_power.re AS real_power,
  net_power.im AS reac_power,
  sqrt(net_power.re * net_power.re + net_power.im * net_power.im) AS app_power,
  CASE WHEN sqrt(power_fund.re * power_fund.re + power_fund.im * power_fund.im) <> 0
       THEN power_fund.re / sqrt(power_fund.re * power_fund.re + power_fund.im * power_fund.im) END AS power_factor_fund
FROM netted
