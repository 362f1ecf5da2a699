"""Reference SQL (DuckDB dialect) for the feature jobs."""

EMBEDDING_LABEL_CONCAT_SQL = """
SELECT label, count(*) AS n,
  coalesce(flatten(list(embedding ORDER BY vec_id) FILTER (WHERE embedding IS NOT NULL)), []) AS features
FROM embeddings GROUP BY label"""

# Java's \s is [ \t\n\x0B\f\r]; edges strip every character up to U+0020.
_WS = r"[ \t\n\x0B\f\r]*"
_SEP = _WS + "," + _WS

TAG_TOKEN_STATS_SQL = f"""
WITH t AS (SELECT key, d, value, regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tr
           FROM user_tags),
b AS (SELECT *, regexp_replace(tr, '({_SEP})+$', '') AS body FROM t),
s AS (SELECT *, regexp_split_to_array(body, '{_SEP}') AS toks FROM b)
SELECT key, d,
  CAST(CASE WHEN value IS NULL THEN NULL WHEN tr = '' THEN 1 WHEN body = '' THEN 0 ELSE len(toks) END AS INTEGER)
    AS n_tokens,
  CASE WHEN value IS NULL THEN NULL WHEN tr = '' THEN '' WHEN body = '' THEN NULL ELSE toks[1] END AS first_token
FROM s"""

FORECAST_LABELS_SQL = """
WITH days AS (SELECT unnest([DATE '2026-08-19', DATE '2026-09-02', DATE '2026-09-16']) AS d),
samples AS (
  SELECT DISTINCT v.uid, days.d FROM days JOIN product_views v ON v.d BETWEEN days.d - 29 AND days.d WHERE v.uid <> ''
),
booked AS (
  SELECT o.uid, o.orderdate FROM order_detail o JOIN product_daily p
    ON o.pkg = CAST(p.productid AS VARCHAR) AND o.orderdate = p.d - 1
  WHERE o.d = DATE '2026-10-01' AND o.orderstatus = '已成交' AND p.producttype = 'L'
    AND p.productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND p.productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
)
SELECT s.uid, s.d, CAST(EXISTS (SELECT 1 FROM booked b WHERE b.uid = s.uid
                                AND b.orderdate BETWEEN s.d + 1 AND s.d + 14) AS INTEGER) AS label
FROM samples s"""
