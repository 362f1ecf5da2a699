"""Reference SQL (DuckDB dialect) for the reports on pairs: plain self-joins."""

CO_VIEWED_PRODUCTS_SQL = """
WITH baskets AS (
  SELECT DISTINCT uid, d, productid FROM product_views v
  WHERE productid IS NOT NULL AND uid <> ''
    AND NOT EXISTS (SELECT 1 FROM agent_flags a WHERE a.d = DATE '2026-09-30' AND a.value = '1' AND a.key = v.uid)
),
sizes AS (SELECT productid, count(*) AS n FROM baskets GROUP BY productid),
pairs AS (
  SELECT x.productid, y.productid AS other_productid, count(*) AS together
  FROM baskets x JOIN baskets y ON x.uid = y.uid AND x.d = y.d AND x.productid <> y.productid
  GROUP BY x.productid, y.productid HAVING count(*) >= 3
),
scored AS (
  SELECT p.*, together::DOUBLE / (s.n + o.n - together) AS similarity
  FROM pairs p JOIN sizes s ON s.productid = p.productid JOIN sizes o ON o.productid = p.other_productid
)
SELECT productid, CAST(row_number() OVER w AS INTEGER) AS rank, other_productid, together, similarity
FROM scored
WINDOW w AS (PARTITION BY productid ORDER BY similarity DESC, other_productid)
QUALIFY rank <= 10"""

INTEREST_PAIRS_SQL = """
WITH tokens AS (
  SELECT DISTINCT key, unnest(string_split_regex(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                                 '\\s*,\\s*')) AS tag
  FROM user_tags WHERE d = DATE '2026-09-30'
),
known AS (SELECT key, tag FROM tokens WHERE tag IN (SELECT tag FROM tag_dictionary)),
rows AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, a.tagname AS tagname_a, b.tagname AS tagname_b,
    (SELECT count(*) FROM known k WHERE k.tag = a.tag) AS users_a,
    (SELECT count(*) FROM known k WHERE k.tag = b.tag) AS users_b,
    (SELECT count(*) FROM known k JOIN known m ON k.key = m.key WHERE k.tag = a.tag AND m.tag = b.tag) AS users_both
  FROM tag_dictionary a JOIN tag_dictionary b ON a.tag < b.tag
)
SELECT *, (users_both * (SELECT count(DISTINCT key) FROM known))::DOUBLE / nullif(users_a * users_b, 0) AS lift FROM rows"""
