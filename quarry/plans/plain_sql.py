"""The jobs' results stated a second way: plain SQL for DuckDB over the raw tables as views.

Each constant computes, by plain SQL, what the job of the same name computes with Spark. The
tests run both over the same tables and compare rows. The SQL follows the written rules
directly (window functions, full sorts, string lists) and makes no attempt to scale; it exists
only as an independent statement of each result.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------------------------

_INT = "[+-]?[0-9]+"


def _int(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{_INT}') THEN TRY_CAST({expr} AS BIGINT) END)"


_LATEST = """
latest AS (
  SELECT table_name, row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (
      PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) AS rn
    FROM cell_versions)
  WHERE rn = 1
)"""

_PLAYS = f"""
split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM listen_log WHERE line IS NOT NULL
),
typed AS (
  SELECT line_no, f[1] AS user_id, f[2] AS track_id,
    {_int('f[3]')} AS local_plays, {_int('f[4]')} AS radio_plays, {_int('f[5]')} AS skips
  FROM split_lines WHERE len(f) >= 5
),
plays AS (
  SELECT * FROM typed
  WHERE local_plays IS NOT NULL AND radio_plays IS NOT NULL AND skips IS NOT NULL
),
merged AS (
  SELECT user_id, track_id, CAST(sum(local_plays) AS BIGINT) AS local_plays,
    CAST(sum(radio_plays) AS BIGINT) AS radio_plays, CAST(sum(skips) AS BIGINT) AS skips
  FROM plays GROUP BY user_id, track_id
),
stats AS (
  SELECT track_id,
    CAST(count(*) FILTER (WHERE local_plays + radio_plays > 0) AS BIGINT) AS listeners,
    CAST(count(*) AS BIGINT) AS any_listeners,
    CAST(sum(local_plays + radio_plays - skips) AS BIGINT) AS score
  FROM merged GROUP BY track_id
)"""

_SALES = f"""
split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM shop_log WHERE line IS NOT NULL
),
sales AS (
  SELECT line_no, f[1] AS date, string_split(f[1], '_')[3] AS year, f[2] AS store,
    {_int('f[3]')} AS price, f[4] AS product, f[5] AS category
  FROM split_lines
  WHERE len(f) >= 5 AND len(string_split(f[1], '_')) >= 3 AND {_int('f[3]')} IS NOT NULL
)"""

_STORED_LISTENS = f"""
{_LATEST.strip()},
stored_rows AS (
  SELECT row_key,
    max(value) FILTER (WHERE qualifier = 'userid') AS user_id,
    max(value) FILTER (WHERE qualifier = 'trackid') AS track_id,
    max(value) FILTER (WHERE qualifier = 'locallistening') AS l,
    max(value) FILTER (WHERE qualifier = 'radiolistening') AS r,
    max(value) FILTER (WHERE qualifier = 'skip') AS s
  FROM latest WHERE table_name = 'listens' AND family = 'stats' GROUP BY row_key
),
stored AS (
  SELECT user_id, track_id, {_int('l')} AS local_plays, {_int('r')} AS radio_plays,
    {_int('s')} AS skips
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, track_id ORDER BY row_key DESC) AS rn
        FROM stored_rows WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
  WHERE rn = 1
)"""

_MATRICES = f"""
parsed AS (
  SELECT matrix, row_no AS i,
    list_transform(string_split(regexp_replace(line, ' +$', ''), ' '),
                   lambda x: {_int('x')}) AS "values"
  FROM matrix_lines
),
health AS (
  SELECT matrix FROM parsed GROUP BY matrix
  HAVING count(*) FILTER (WHERE list_count("values") <> len("values")) = 0
     AND min(len("values")) = max(len("values"))
),
m AS (SELECT p.* FROM parsed p JOIN health USING (matrix)),
cells AS (
  SELECT matrix, i, unnest(generate_series(0, len("values") - 1)) AS j, unnest("values") AS v
  FROM m
)"""

_OWNERS = f"""
{_LATEST.strip()},
owners AS (
  SELECT row_key AS owner_id,
    max(value) FILTER (WHERE qualifier = 'last_name') AS last_name,
    max(value) FILTER (WHERE qualifier = 'first_name') AS first_name,
    max(value) FILTER (WHERE qualifier = 'birth_date') AS birth_date,
    max(value) FILTER (WHERE qualifier = 'address') AS address
  FROM latest WHERE table_name = 'owners' AND family = 'info' GROUP BY row_key
)"""

_LABELS = """
labels AS (
  SELECT p.product_id, c.label
  FROM product_dim p LEFT JOIN category_dim c ON p.category_id = c.category_id
)"""

_PUBS = """
pubs AS (SELECT DISTINCT seq, ts, topic, kind, client, line FROM feed WHERE kind = 'pub')"""

_TAGS = f"""
{_PUBS.strip()},
tag_fields AS (
  SELECT seq, ts, unnest(string_split(line, ' ')) AS hashtag,
    unnest(generate_series(0, len(string_split(line, ' ')) - 1)) AS pos
  FROM pubs WHERE line IS NOT NULL
),
tags AS (SELECT * FROM tag_fields WHERE starts_with(hashtag, '#'))"""

_FLOAT = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

_POINTS = f"""
{_PUBS.strip()},
pt_fields AS (
  SELECT ts, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM pubs WHERE topic = 'points' AND line IS NOT NULL
),
pts AS (
  SELECT ts, CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y FROM pt_fields
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '{_FLOAT}')
    AND regexp_full_match(f[2], '{_FLOAT}')
    AND isfinite(CAST(f[1] AS DOUBLE)) AND isfinite(CAST(f[2] AS DOUBLE))
)"""

# Wide-column store ---------------------------------------------------------------------------

LATEST_CELLS = f"WITH {_LATEST.strip()} SELECT * FROM latest"

CELLS_AS_OF_VERSION = f"""
WITH {_LATEST.strip().replace(
    'FROM cell_versions)', 'FROM cell_versions WHERE version <= 1751328000000)')}
SELECT * FROM latest"""

SCAN_WIDE_TABLE = f"""
WITH {_LATEST.strip()}
SELECT row_key,
  max(value) FILTER (WHERE qualifier = 'address') AS address,
  max(value) FILTER (WHERE qualifier = 'birth_date') AS birth_date
FROM latest
WHERE table_name = 'owners' AND family = 'info' AND qualifier IN ('address', 'birth_date')
GROUP BY row_key"""

COPY_TABLE = f"""
WITH {_LATEST.strip()}
SELECT row_key, family, qualifier, value FROM latest WHERE table_name = 'students'"""

STUDENT_CELLS_SOURCE = f"""
WITH {_LATEST.strip()},
st AS (
  SELECT row_key AS student_id,
    count(*) FILTER (WHERE family = 'info' AND qualifier = 'last_name') AS has_last,
    count(*) FILTER (WHERE family = 'info' AND qualifier = 'first_name') AS has_first,
    count(*) FILTER (WHERE family = 'info' AND qualifier = 'age') AS has_age,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'last_name') AS last_name,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'first_name') AS first_name,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'age') AS age_text
  FROM latest WHERE table_name = 'students' GROUP BY row_key
),
records AS (
  SELECT student_id, last_name, first_name,
    CASE WHEN regexp_full_match(age_text, '{_INT}') THEN TRY_CAST(age_text AS INTEGER) END AS age
  FROM st WHERE has_last > 0 AND has_first > 0 AND has_age > 0
),
ok AS (SELECT * FROM records WHERE age IS NOT NULL),
grades AS (
  SELECT row_key AS student_id, qualifier,
    CASE WHEN regexp_full_match(value, '{_INT}') THEN TRY_CAST(value AS INTEGER) END AS grade
  FROM latest WHERE table_name = 'students' AND family = 'notes'
)"""

STUDENT_RECORDS = f"""
{STUDENT_CELLS_SOURCE}
SELECT o.student_id, any_value(o.last_name) AS last_name, any_value(o.first_name) AS first_name,
  any_value(o.age) AS age,
  coalesce(map_from_entries(list(struct_pack(k := g.qualifier, v := g.grade))
             FILTER (WHERE g.grade IS NOT NULL)), MAP {{}}) AS grades
FROM ok o LEFT JOIN grades g USING (student_id)
GROUP BY o.student_id"""

STUDENT_CELLS = f"""
{STUDENT_CELLS_SOURCE}
SELECT student_id AS row_key, 'info' AS family, 'last_name' AS qualifier, last_name AS value FROM ok
UNION ALL SELECT student_id, 'info', 'first_name', first_name FROM ok
UNION ALL SELECT student_id, 'info', 'age', CAST(age AS VARCHAR) FROM ok
UNION ALL SELECT g.student_id, 'notes', g.qualifier, CAST(g.grade AS VARCHAR)
  FROM grades g JOIN ok USING (student_id) WHERE g.grade IS NOT NULL"""

UPSERT_CELLS = f"""
WITH {_LATEST.strip()},
puts AS (
  SELECT table_name, row_key, family, qualifier, arg_max(value, change_seq) AS value
  FROM cell_changes
  WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL
)
SELECT table_name, row_key, family, qualifier, coalesce(p.value, l.value) AS value
FROM latest l FULL OUTER JOIN puts p USING (table_name, row_key, family, qualifier)"""

DELETE_CELLS = f"""
WITH {_LATEST.strip()},
dels AS (SELECT * FROM cell_changes WHERE op = 'delete')
SELECT table_name, row_key, family, qualifier, value FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM dels d
  WHERE d.table_name = l.table_name AND d.row_key = l.row_key
    AND ((d.family IS NULL AND d.qualifier IS NULL)
      OR (d.family = l.family AND d.qualifier IS NULL)
      OR (d.family = l.family AND d.qualifier = l.qualifier)))"""

APPEND_CELLS = f"""
WITH {_LATEST.strip()},
apps AS (
  SELECT table_name, row_key, family, qualifier,
    string_agg(coalesce(value, ''), '' ORDER BY change_seq) AS suffix
  FROM cell_changes WHERE op = 'append' AND family IS NOT NULL AND qualifier IS NOT NULL
  GROUP BY ALL
)
SELECT table_name, row_key, family, qualifier,
  CASE WHEN a.suffix IS NULL THEN l.value ELSE coalesce(l.value, '') || a.suffix END AS value
FROM latest l FULL OUTER JOIN apps a USING (table_name, row_key, family, qualifier)"""

INCREMENT_CELLS = f"""
WITH {_LATEST.strip()},
incs AS (
  SELECT table_name, row_key, family, qualifier, CAST(sum({_int('value')}) AS BIGINT) AS delta,
    count({_int('value')}) AS n_ok
  FROM cell_changes WHERE op = 'increment' AND family IS NOT NULL AND qualifier IS NOT NULL
  GROUP BY ALL
),
j AS (
  SELECT table_name, row_key, family, qualifier, l.value AS cur, l.version IS NOT NULL AS has_cur,
    i.delta, coalesce(i.n_ok, 0) AS n_ok
  FROM latest l FULL OUTER JOIN incs i USING (table_name, row_key, family, qualifier)
)
SELECT table_name, row_key, family, qualifier,
  CASE WHEN n_ok > 0 AND (NOT has_cur OR {_int('cur')} IS NOT NULL)
       THEN CAST(coalesce({_int('cur')}, 0) + delta AS VARCHAR) ELSE cur END AS value
FROM j WHERE has_cur OR n_ok > 0"""

# Fleet ---------------------------------------------------------------------------------------

REPAIRS_JOIN = """
SELECT v.vehicle_id, v.mileage, v.brand, v.mechanic_id, v.model, m.last_name, m.first_name, m.status
FROM vehicles v JOIN mechanics m ON v.mechanic_id = m.mechanic_id"""

MECHANIC_VEHICLES = """
SELECT m.mechanic_id,
  coalesce(list(v.vehicle_id ORDER BY v.vehicle_id) FILTER (WHERE v.vehicle_id IS NOT NULL),
           []::BIGINT[]) AS vehicle_ids
FROM mechanics m LEFT JOIN vehicles v ON v.mechanic_id = m.mechanic_id
GROUP BY m.mechanic_id"""

ADD_VEHICLE_LIST_COLUMN = """
SELECT m.mechanic_id, any_value(m.last_name) AS last_name, any_value(m.first_name) AS first_name,
  any_value(m.status) AS status,
  coalesce(list(v.vehicle_id ORDER BY v.vehicle_id) FILTER (WHERE v.vehicle_id IS NOT NULL),
           []::BIGINT[]) AS vehicles
FROM mechanics m LEFT JOIN vehicles v ON v.mechanic_id = m.mechanic_id
GROUP BY m.mechanic_id"""

MECHANIC_WORKLOAD = """
SELECT m.mechanic_id, CAST(count(v.vehicle_id) AS BIGINT) AS n_vehicles,
  CAST(coalesce(sum(v.mileage), 0) AS BIGINT) AS total_mileage,
  CASE WHEN count(v.mileage) > 0 THEN coalesce(sum(v.mileage), 0) / count(v.mileage) END
    AS avg_mileage
FROM mechanics m LEFT JOIN vehicles v ON v.mechanic_id = m.mechanic_id
GROUP BY m.mechanic_id"""

REGISTRATIONS_BY_YEAR_BRAND = """
SELECT v.first_year, m.brand, CAST(count(*) AS BIGINT) AS n_registrations
FROM vehicles v JOIN vehicle_models m ON v.model_id = m.model_id
GROUP BY v.first_year, m.brand"""

REGISTRATIONS_BY_BRAND = """
SELECT m.brand, CAST(count(*) AS BIGINT) AS n_registrations
FROM vehicles v JOIN vehicle_models m ON v.model_id = m.model_id
WHERE v.first_year = 2020 GROUP BY m.brand"""

TOP_BRANDS = f"""
SELECT CAST(row_number() OVER (ORDER BY n_registrations DESC, brand) AS INTEGER) AS rank,
  brand, n_registrations
FROM ({REGISTRATIONS_BY_BRAND}) WHERE brand IS NOT NULL
ORDER BY n_registrations DESC, brand LIMIT 3"""

VEHICLE_OWNER_PAIRS = """
SELECT vehicle_id, reg_number, e.key AS owner_no, e.value AS owner_id
FROM (SELECT vehicle_id, reg_number, unnest(map_entries(owners)) AS e FROM vehicles)"""

VEHICLES_PER_OWNER = f"""
WITH pairs AS ({VEHICLE_OWNER_PAIRS})
SELECT owner_id, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS n_vehicles,
  CAST(count(*) FILTER (WHERE owner_no = 1) AS BIGINT) AS n_first_owner
FROM pairs GROUP BY owner_id"""

LOOKUP_OWNER_RECORDS = f"""
WITH {_OWNERS.strip()},
keys AS (SELECT DISTINCT unnest(map_values(owners)) AS owner_id FROM vehicles)
SELECT o.* FROM owners o WHERE o.owner_id IN (SELECT owner_id FROM keys)"""

VEHICLE_REGISTER = f"""
WITH {_OWNERS.strip()},
numbered AS (
  SELECT vehicle_id, unnest(map_keys(owners)) AS owner_no, unnest(map_values(owners)) AS owner_id
  FROM vehicles
),
holder AS (
  SELECT vehicle_id, owner_id FROM numbered
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY owner_no DESC) = 1
)
SELECT v.vehicle_id, v.reg_number, v.status, m.brand, m.model,
  h.owner_id, o.last_name, o.first_name, o.address
FROM vehicles v LEFT JOIN vehicle_models m ON v.model_id = m.model_id
LEFT JOIN holder h ON v.vehicle_id = h.vehicle_id LEFT JOIN owners o ON h.owner_id = o.owner_id"""

UPDATE_OWNER_ADDRESS = f"""
WITH {_OWNERS.strip()},
upd AS (
  SELECT row_key AS owner_id, arg_max(value, change_seq) AS new_address FROM cell_changes
  WHERE table_name = 'owners' AND op = 'put' AND family = 'info' AND qualifier = 'address'
    AND value IS NOT NULL
  GROUP BY row_key
)
SELECT o.owner_id, o.last_name, o.first_name, o.birth_date,
  coalesce(u.new_address, o.address) AS address
FROM owners o LEFT JOIN upd u USING (owner_id)"""

# Listening log -------------------------------------------------------------------------------

INGEST_LISTEN_LOG = f"WITH {_PLAYS.strip()} SELECT * FROM plays"
MERGE_LISTENS = f"WITH {_PLAYS.strip()} SELECT * FROM merged"
TRACK_STATS = f"WITH {_PLAYS.strip()} SELECT * FROM stats"

HIT_PARADE = f"""
WITH {_PLAYS.strip()}
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, score DESC, track_id) AS INTEGER) AS rank,
  track_id, listeners, score
FROM stats WHERE listeners > 0"""

HIT_PARADE_ANY_LISTENER = f"""
WITH {_PLAYS.strip()}
SELECT CAST(row_number() OVER (ORDER BY any_listeners DESC, score DESC, track_id) AS INTEGER)
    AS rank,
  track_id, any_listeners AS listeners, score
FROM stats"""

_PLAYS_WITH_SRC = (
    _PLAYS.strip()
    .replace("SELECT line_no, string_split", "SELECT line_no, src, string_split")
    .replace("SELECT line_no, f[1] AS user_id", "SELECT line_no, src, f[1] AS user_id")
)

LISTENING_BY_DAY = f"""
WITH {_PLAYS_WITH_SRC}
SELECT nullif(regexp_extract(src, '(?:^|/)d=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS day,
  CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(local_plays + radio_plays) AS BIGINT) AS plays,
  CAST(sum(skips) AS BIGINT) AS skips, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM plays GROUP BY 1"""

LISTENER_RETENTION = f"""
WITH {_PLAYS_WITH_SRC},
active AS (
  SELECT DISTINCT user_id, TRY_CAST(nullif(
    regexp_extract(src, '(?:^|/)d=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS day
  FROM plays WHERE CAST(local_plays AS HUGEINT) + radio_plays > 0
),
since AS (
  SELECT day, min(day) OVER (PARTITION BY user_id) AS first_day FROM active WHERE day IS NOT NULL
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS listeners
FROM since GROUP BY ALL"""

USER_LISTENING_TOTALS = f"""
WITH {_PLAYS.strip()}
SELECT user_id, CAST(sum(local_plays + radio_plays) AS BIGINT) AS plays,
  CAST(sum(skips) AS BIGINT) AS skips, CAST(count(DISTINCT track_id) AS BIGINT) AS tracks
FROM plays GROUP BY user_id"""

LOAD_LISTENS_REPLACE = f"""
WITH {_PLAYS.strip()}, {_STORED_LISTENS.strip()}
SELECT * FROM merged
UNION ALL
SELECT s.* FROM stored s ANTI JOIN merged m USING (user_id, track_id)"""

LOAD_LISTENS_ACCUMULATE = f"""
WITH {_PLAYS.strip()}, {_STORED_LISTENS.strip()}
SELECT user_id, track_id,
  CASE WHEN m.user_id IS NULL THEN s.local_plays
       ELSE coalesce(s.local_plays, 0) + m.local_plays END AS local_plays,
  CASE WHEN m.user_id IS NULL THEN s.radio_plays
       ELSE coalesce(s.radio_plays, 0) + m.radio_plays END AS radio_plays,
  CASE WHEN m.user_id IS NULL THEN s.skips ELSE coalesce(s.skips, 0) + m.skips END AS skips
FROM stored s FULL OUTER JOIN merged m USING (user_id, track_id)"""

LISTEN_KEY_COLLISIONS = f"""
WITH {_PLAYS.strip()}, {_STORED_LISTENS.strip()},
pairs AS (
  SELECT user_id, track_id FROM merged UNION SELECT user_id, track_id FROM stored
)
SELECT user_id || track_id AS row_key, CAST(count(*) AS BIGINT) AS n_pairs
FROM pairs GROUP BY 1 HAVING count(*) >= 2"""

LOG_QUALITY_BY_FILE = f"""
WITH listen_lines AS (
  SELECT src, line,
    string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM listen_log
),
listen_ok AS (
  SELECT src, coalesce(line IS NOT NULL AND len(f) >= 5 AND {_int('f[3]')} IS NOT NULL
    AND {_int('f[4]')} IS NOT NULL AND {_int('f[5]')} IS NOT NULL, false) AS ok
  FROM listen_lines
),
shop_lines AS (
  SELECT src, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM shop_log
),
shop_ok AS (
  SELECT src, coalesce(line IS NOT NULL AND len(f) >= 5 AND len(string_split(f[1], '_')) >= 3
    AND {_int('f[3]')} IS NOT NULL, false) AS ok
  FROM shop_lines
)
SELECT 'listen_log' AS log, src, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_valid,
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_quarantined
FROM listen_ok GROUP BY src
UNION ALL
SELECT 'shop_log', src, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE ok) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT)
FROM shop_ok GROUP BY src"""

ROW_INDEX = """
SELECT line_no, CAST(row_number() OVER (ORDER BY src, line_no) - 1 AS BIGINT) AS pos
FROM listen_log"""

# Matrices ------------------------------------------------------------------------------------

LOAD_MATRIX = f"WITH {_MATRICES.strip()} SELECT matrix, i, \"values\" FROM m"

MATRIX_SHAPE = f"""
WITH {_MATRICES.strip()}
SELECT matrix, CAST(count(*) AS BIGINT) AS n_rows, CAST(max(len("values")) AS INTEGER) AS n_cols
FROM m GROUP BY matrix"""

MATRIX_GET = f"""
WITH {_MATRICES.strip()}
SELECT i, CAST(i % len("values") AS INTEGER) AS j, "values"[i % len("values") + 1] AS v
FROM m WHERE matrix = 'A'"""

MATRIX_EQUALS = f"""
WITH {_MATRICES.strip()},
pairs AS (SELECT 'A' AS l, 'A_copy' AS r UNION ALL SELECT 'A', 'C')
SELECT l AS "left", r AS "right",
  (SELECT count(*) FROM m WHERE matrix = l) > 0
  AND (SELECT count(*) FROM m WHERE matrix = r) > 0
  AND (SELECT count(*) FROM (SELECT i, "values" FROM m WHERE matrix = l) a
       FULL OUTER JOIN (SELECT i, "values" FROM m WHERE matrix = r) b ON a.i = b.i
       WHERE a.i IS NULL OR b.i IS NULL OR a."values" <> b."values") = 0 AS equal
FROM pairs"""

MATRIX_ADD = f"""
WITH {_MATRICES.strip()}
SELECT a.i, list_transform(list_zip(a."values", c."values"), lambda p: p[1] + p[2]) AS "values"
FROM m a JOIN m c ON a.i = c.i AND a.matrix = 'A' AND c.matrix = 'C'"""

MATRIX_TRANSPOSE = f"""
WITH {_MATRICES.strip()}
SELECT CAST(j AS BIGINT) AS i, list(v ORDER BY i) AS "values"
FROM cells WHERE matrix = 'A' GROUP BY j"""

MATRIX_MULTIPLY = f"""
WITH {_MATRICES.strip()},
b AS (
  SELECT j, v, row_number() OVER (PARTITION BY j ORDER BY i) - 1 AS t
  FROM cells WHERE matrix = 'B'
),
prod AS (
  SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v
  FROM cells a JOIN b ON a.j = b.t WHERE a.matrix = 'A' GROUP BY a.i, b.j
)
SELECT i, list(v ORDER BY j) AS "values" FROM prod GROUP BY i"""

SCALE_VECTORS = f"""
WITH {_MATRICES.strip()}
SELECT i, list_transform("values", lambda x: x * 3) AS "values" FROM m WHERE matrix = 'A'"""

OUTER_PRODUCTS = f"""
WITH {_MATRICES.strip()}
SELECT a.i,
  list_transform(a."values", lambda x: list_transform(c."values", lambda y: x * y)) AS "values"
FROM m a JOIN m c ON a.i = c.i AND a.matrix = 'A' AND c.matrix = 'C'"""

MATRIX_TO_TEXT = f"""
WITH {_MATRICES.strip()}
SELECT i, '(' || array_to_string(list_transform("values", lambda x: CAST(x AS VARCHAR)), ' ') || ')'
  AS text
FROM m WHERE matrix = 'A'"""

ROW_IS_SORTED = f"""
WITH {_MATRICES.strip()}
SELECT matrix, i,
  len("values") < 2 OR list_bool_and(list_transform(generate_series(1, len("values") - 1),
    lambda k: "values"[k] <= "values"[k + 1])) AS ascending,
  len("values") < 2 OR list_bool_and(list_transform(generate_series(1, len("values") - 1),
    lambda k: "values"[k] > "values"[k + 1])) AS descending
FROM m"""

# Stored sales and catalogue ------------------------------------------------------------------

DENORMALIZE_SALES = f"""
WITH {_LABELS.strip()}
SELECT s.sale_id, s.client_id, s.product_id, s.store_id, s.sale_date, l.label
FROM sale_records s LEFT JOIN labels l ON s.product_id = l.product_id"""

SALE_LABEL_AUDIT = f"""
WITH {_LABELS.strip()}
SELECT s.sale_id, s.label AS stored_label, l.label AS resolved_label
FROM sale_records s LEFT JOIN labels l ON s.product_id = l.product_id
WHERE s.label IS NOT NULL AND (l.label IS NULL OR l.label <> s.label)"""

SALES_COUNT_BY_CATEGORY = """
SELECT CASE WHEN p.product_id IS NULL THEN s.product_id
            WHEN p.category_id IS NULL THEN 'none'
            WHEN c.category_id IS NULL THEN p.category_id
            ELSE coalesce(c.label, '') END AS category,
  CAST(count(*) AS BIGINT) AS n_sales
FROM sale_records s
LEFT JOIN product_dim p ON s.product_id = p.product_id
LEFT JOIN category_dim c ON p.category_id = c.category_id
WHERE s.product_id IS NOT NULL
GROUP BY 1"""

SALES_COUNT_DENORMALIZED = """
SELECT label, CAST(count(*) AS BIGINT) AS n_sales FROM sale_records
WHERE label IS NOT NULL GROUP BY label"""

INSERT_ENRICHED_SALES = """
SELECT s.sale_id, s.client_id, s.product_id, s.store_id, s.sale_date, c.label
FROM sale_records s
JOIN product_dim p ON s.product_id = p.product_id
JOIN category_dim c ON p.category_id = c.category_id"""

LOOKUP_PRICE = """
SELECT n.product_id, coalesce(p.price, -1.0) AS price
FROM (SELECT DISTINCT product_id FROM sale_records WHERE product_id IS NOT NULL) n
LEFT JOIN product_dim p ON n.product_id = p.product_id"""

PRICE_RANGE = """
SELECT product_id, name, price FROM product_dim WHERE price > 50.0 AND price < 100.0"""

APPLY_DISCOUNT = """
SELECT product_id, name, price * ((100.0 - 10) / 100.0) AS price FROM product_dim"""

WEIGHTED_AVERAGE_PRICE = """
WITH w AS (
  SELECT product_id, count(*) AS w FROM sale_records
  WHERE product_id IS NOT NULL GROUP BY product_id
),
pw AS (
  SELECT p.category_id, p.price, coalesce(w.w, 0) AS w
  FROM product_dim p LEFT JOIN w USING (product_id)
  WHERE p.category_id IS NOT NULL
)
SELECT category_id,
  CASE WHEN coalesce(sum(w) FILTER (WHERE price IS NOT NULL), 0) > 0
       THEN sum(price * w) FILTER (WHERE price IS NOT NULL)
            / sum(w) FILTER (WHERE price IS NOT NULL) END AS avg_price,
  CAST(coalesce(sum(w) FILTER (WHERE price IS NOT NULL), 0) AS BIGINT) AS total_weight
FROM pw GROUP BY category_id"""

# Shop log ------------------------------------------------------------------------------------

INGEST_SHOP_LOG = f"WITH {_SALES.strip()} SELECT * FROM sales"

REVENUE_FOR_YEAR = f"""
WITH {_SALES.strip()}
SELECT CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue FROM sales WHERE year = '2019'"""

REVENUE_BY_YEAR = f"""
WITH {_SALES.strip()}
SELECT year, CAST(sum(price) AS BIGINT) AS revenue, CAST(count(*) AS BIGINT) AS n_lines
FROM sales GROUP BY year"""

REVENUE_BY_CATEGORY = f"""
WITH {_SALES.strip()}
SELECT category, CAST(sum(price) AS BIGINT) AS revenue,
  category || ':' || CAST(CAST(sum(price) AS BIGINT) AS VARCHAR) AS line
FROM sales GROUP BY category"""

BEST_SELLER_BY_CATEGORY = f"""
WITH {_SALES.strip()},
counts AS (SELECT category, product, count(*) AS n FROM sales GROUP BY ALL)
SELECT category, product, CAST(n AS BIGINT) AS n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, product) AS rn FROM counts)
WHERE rn = 1"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH {_SALES.strip()},
counts AS (SELECT category, product, count(*) AS n FROM sales GROUP BY ALL)
SELECT category, CAST(rn AS INTEGER) AS rank, product, CAST(n AS BIGINT) AS n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, product) AS rn FROM counts)
WHERE rn <= 3"""

REVENUE_BY_STORE_YEAR = f"""
WITH {_SALES.strip()}
SELECT store, year, CAST(sum(price) AS BIGINT) AS revenue, CAST(count(*) AS BIGINT) AS n_lines
FROM sales GROUP BY store, year"""

SALES_OF_YEAR = f"""
WITH {_SALES.strip()}
SELECT line_no, store, product, price FROM sales WHERE year = '2019'"""

# Feed ----------------------------------------------------------------------------------------

STREAM_INGEST_FEED = "SELECT DISTINCT seq, ts, topic, kind, client, line FROM feed"

EXTRACT_HASHTAGS = f"""
WITH {_TAGS.strip()}
SELECT seq, CAST(pos AS INTEGER) AS pos, hashtag FROM tags"""

HASHTAG_TOTALS = f"""
WITH {_TAGS.strip()}
SELECT hashtag, CAST(count(*) AS BIGINT) AS n FROM tags GROUP BY hashtag"""

LETTER_COUNT = f"""
WITH {_PUBS.strip()}
SELECT topic, CAST(coalesce(sum(length(replace(line, ' ', ''))), 0) AS BIGINT) AS letters
FROM pubs GROUP BY topic"""

STREAM_TOPIC_LATEST = f"""
WITH {_PUBS.strip()}
SELECT topic, seq, ts, line AS message FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY ts DESC, seq DESC) AS rn FROM pubs)
WHERE rn = 1"""

STREAM_TOPIC_DELIVERY = f"""
WITH {_PUBS.strip()},
subs AS (
  SELECT client AS subscriber, topic, min(ts) AS subscribed_at FROM feed
  WHERE kind = 'sub' GROUP BY client, topic
)
SELECT s.subscriber, s.topic, p.seq, p.ts, p.line AS message
FROM subs s JOIN pubs p ON p.topic = s.topic AND p.ts > s.subscribed_at"""

STREAM_WINDOW_RATIO = f"""
WITH {_POINTS.strip()},
w AS (
  SELECT time_bucket(INTERVAL 4 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws,
    count(*) AS n, count(*) FILTER (WHERE x * x + y * y <= 1) AS k
  FROM pts GROUP BY 1
)
SELECT ws AS window_start, ws + INTERVAL 4 SECOND AS window_end, CAST(n AS BIGINT) AS n_points,
  CAST(k AS BIGINT) AS n_inside, 4.0 * k / n AS ratio
FROM w"""

STREAM_TOP_HASHTAGS = f"""
WITH {_TAGS.strip()},
c AS (
  SELECT time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws,
    hashtag, count(*) AS n
  FROM tags GROUP BY 1, 2
)
SELECT ws AS window_start, CAST(rn AS INTEGER) AS rank, hashtag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, hashtag) AS rn FROM c)
WHERE rn <= 10"""

STREAM_TOP_HASHTAGS_SLIDING = f"""
WITH {_TAGS.strip()},
starts AS (
  SELECT hashtag,
    unnest(generate_series(
      (floor(epoch_us(ts) / 3000000) - 6)::BIGINT, floor(epoch_us(ts) / 3000000)::BIGINT))
      AS k, epoch_us(ts) AS us
  FROM tags
),
c AS (
  SELECT k, hashtag, count(*) AS n FROM starts
  WHERE k * 3000000 <= us AND us < k * 3000000 + 20000000 GROUP BY k, hashtag
)
SELECT make_timestamptz(k * 3000000) AS window_start, CAST(rn AS INTEGER) AS rank, hashtag,
  CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, hashtag) AS rn FROM c)
WHERE rn <= 10"""
