"""Reference SQL (DuckDB dialect) for the feed jobs that need no XML parsing."""

FEED_LATEST_VERSION_SQL = """
SELECT productid, d, xml FROM (
  SELECT *, row_number() OVER (PARTITION BY productid ORDER BY d DESC, xml DESC) AS rn FROM product_feed)
WHERE rn = 1"""
