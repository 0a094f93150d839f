"""Reference SQL (DuckDB dialect) for the ingest jobs over the stored tables."""

_ITEMS = ["movieNm", "openDt", "audiCnt", "audiAcc", "scrnCnt", "showCnt", "rank", "rankInten",
          "movieCd"]

_LIST = ("CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.boxOfficeResult')) = 'OBJECT' "
         "AND json_type(json_extract(body, '$.boxOfficeResult.dailyBoxOfficeList')) = 'ARRAY' "
         "THEN CAST(json_extract(body, '$.boxOfficeResult.dailyBoxOfficeList') AS JSON[]) END")

_ITEM_ROWS = f"""
lists AS (SELECT fetch_id, areaCd, targetDt, {_LIST} AS l FROM chart_payloads),
items AS (SELECT fetch_id, areaCd, targetDt, CAST(i AS INTEGER) AS item_no, l[i] AS item
          FROM lists, LATERAL (SELECT unnest(generate_series(1, len(l))) AS i) WHERE l IS NOT NULL
            AND len(l) > 0)
"""

PAYLOAD_ITEMS = f"""
WITH {_ITEM_ROWS}
SELECT fetch_id, item_no, areaCd, targetDt AS date,
       {', '.join(f"coalesce(json_extract_string(item, '$.{f}'), '') AS {f}" for f in _ITEMS)}
FROM items
"""

_SPINE = """
areas AS (SELECT areaCd FROM chart_rows UNION SELECT areaCd FROM chart_payloads),
spine AS (SELECT areaCd, strftime(d, '%Y%m%d') AS target_dt
          FROM areas, LATERAL (SELECT unnest(generate_series(DATE '2010-01-01',
               least(DATE '2025-12-31', DATE '2026-01-01' - INTERVAL 1 DAY), INTERVAL 1 DAY)) AS d)),
stored AS (SELECT DISTINCT areaCd, trim(date) AS target_dt FROM chart_rows WHERE trim(date) <> '')
"""

DAY_SPINE = f"WITH {_SPINE} SELECT areaCd, target_dt FROM spine"

STORED_CHARTS = """
SELECT areaCd, trim(date) AS target_dt, count(*) AS rows FROM chart_rows
WHERE trim(date) <> '' GROUP BY 1, 2
"""

FETCH_PLAN = f"""
WITH {_SPINE},
todo AS (SELECT * FROM spine s WHERE NOT EXISTS (
           SELECT 1 FROM stored t WHERE t.areaCd = s.areaCd AND t.target_dt = s.target_dt))
SELECT CAST(row_number() OVER (ORDER BY target_dt, areaCd) AS INTEGER) AS plan_no, areaCd, target_dt
FROM todo ORDER BY target_dt, areaCd LIMIT 3000
"""

_ACCEPTED = f"""
{_ITEM_ROWS},
fresh AS (SELECT * FROM items i WHERE NOT EXISTS (
            SELECT 1 FROM chart_rows c WHERE c.areaCd = i.areaCd AND trim(c.date) = trim(i.targetDt))),
winner AS (SELECT areaCd, trim(targetDt) AS t, min(fetch_id) AS fetch_id FROM fresh GROUP BY 1, 2),
accepted AS (SELECT f.* FROM fresh f JOIN winner w USING (fetch_id))
"""

LANDED_ROWS = f"""
WITH {_ACCEPTED}
SELECT areaCd, targetDt AS date, item_no,
       {', '.join(f"coalesce(json_extract_string(item, '$.{f}'), '') AS {f}" for f in _ITEMS)},
       fetch_id
FROM accepted
"""

RUN_REPORT = f"""
WITH {_SPINE}, {_ACCEPTED},
outcomes AS (
  SELECT p.areaCd, trim(p.targetDt) AS t,
         bool_or(coalesce(len(l.l) > 0, false)) AS with_rows,
         bool_or(l.l IS NOT NULL) AS has_env
  FROM chart_payloads p JOIN lists l USING (fetch_id)
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.areaCd = p.areaCd AND s.target_dt = trim(p.targetDt))
  GROUP BY 1, 2),
present AS (SELECT areaCd, target_dt FROM stored
            UNION SELECT areaCd, trim(targetDt) FROM accepted)
SELECT CAST((SELECT count(*) FROM outcomes) AS BIGINT) AS attempted,
       CAST((SELECT count(*) FROM outcomes WHERE with_rows) AS BIGINT) AS with_rows,
       CAST((SELECT count(*) FROM outcomes WHERE NOT with_rows AND has_env) AS BIGINT) AS empty,
       CAST((SELECT count(*) FROM outcomes WHERE NOT with_rows AND NOT has_env) AS BIGINT) AS failed,
       CAST((SELECT count(*) FROM accepted) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM spine s WHERE NOT EXISTS (
             SELECT 1 FROM present p WHERE p.areaCd = s.areaCd AND p.target_dt = s.target_dt))
            AS BIGINT) AS "left"
"""

REPEATED_APPENDS = """
SELECT areaCd, trim(date) AS target_dt, count(DISTINCT loaded_at) AS appends, count(*) AS rows,
       min(line_no) AS first_line_no, min(loaded_at) AS first_loaded
FROM chart_rows GROUP BY 1, 2 HAVING count(DISTINCT loaded_at) > 1
"""

LOAD_DELAYS = """
WITH c AS (
  SELECT areaCd, CAST(try_strptime(replace(trim(date), '-', ''), '%Y%m%d') AS DATE) AS day,
         min(loaded_at) AS first_loaded
  FROM chart_rows
  WHERE regexp_full_match(replace(trim(date), '-', ''), '[0-9]{8}')
    AND try_strptime(replace(trim(date), '-', ''), '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2),
d AS (SELECT areaCd, CAST(year(day) AS INTEGER) AS year,
             date_diff('day', day, CAST(first_loaded AS DATE)) AS delay FROM c)
SELECT areaCd, year, count(*) AS charts, avg(delay) AS mean_delay,
       CAST(max(delay) AS INTEGER) AS max_delay, count(*) FILTER (WHERE delay > 2) AS late_charts
FROM d GROUP BY 1, 2
"""
