"""The position jobs stated in SQL (DuckDB dialect, tables under their own names), to check them against."""

PARTITION_EXTENTS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM capture_records GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM capture_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

RELANDED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM capture_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

PRODUCER_RETRIES_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM capture_records),
l AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag("key") OVER w AS prev_key,
         lag("value") OVER w AS prev_value
  FROM p WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", prev_offset AS previous_offset FROM l
WHERE prev_offset IS NOT NULL AND "value" IS NOT NULL
  AND NOT regexp_full_match(CAST("value" AS VARCHAR), '\\s*')
  AND "key" IS NOT DISTINCT FROM prev_key AND "value" = prev_value
"""

RATE_CAPPED_OFFSET_RANGES_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM capture_records),
e AS (SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM p GROUP BY ALL),
b AS (SELECT topic, "partition", f, e, unnest(range(0, (e - f + 499) // 500)) AS batch_id FROM e),
c AS (SELECT p.topic, p."partition", (p."offset" - e.f) // 500 AS batch_id, count(*) AS records
      FROM p JOIN e USING (topic, "partition") GROUP BY ALL)
SELECT CAST(b.batch_id AS BIGINT) AS batch_id, b.topic, b."partition",
       f + 500 * b.batch_id AS from_offset, least(f + 500 * (b.batch_id + 1), e) AS until_offset,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM b LEFT JOIN c USING (topic, "partition", batch_id)
"""

CURRENT_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM d)
SELECT group_id, topic, "partition", committed_offset, committed_at FROM r WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH cur AS ({CURRENT_POSITIONS_SQL}),
p AS (SELECT DISTINCT topic, "partition", "offset" FROM capture_records),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM p GROUP BY ALL)
SELECT cur.group_id, cur.topic, cur."partition", cur.committed_offset, e.end_offset,
       e.end_offset - cur.committed_offset AS lag,
       (SELECT count(*) FROM p WHERE p.topic = cur.topic AND p."partition" = cur."partition"
          AND p."offset" >= cur.committed_offset) AS pending_records
FROM cur LEFT JOIN e USING (topic, "partition")
"""

COMMIT_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
o AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS prev FROM d),
e AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM capture_records GROUP BY ALL)
SELECT group_id, topic, "partition", committed_offset, committed_at, 'rewind' AS anomaly
FROM o WHERE prev IS NOT NULL AND committed_offset < prev
UNION ALL
SELECT group_id, o.topic, o."partition", committed_offset, committed_at, 'out_of_range'
FROM o JOIN e USING (topic, "partition") WHERE committed_offset < lo OR committed_offset > hi
"""

ARCHIVE_LIVE_RECONCILIATION_SQL = """
WITH a AS (SELECT DISTINCT topic, "partition", "offset" FROM capture_archive),
l AS (SELECT DISTINCT topic, "partition", "offset" FROM capture_records),
u AS (SELECT topic, "partition", "offset", max(ia) AS ia, max(il) AS il FROM (
        SELECT *, 1 AS ia, 0 AS il FROM a UNION ALL SELECT *, 0, 1 FROM l) GROUP BY ALL)
SELECT topic, "partition", CAST(sum(ia) AS BIGINT) AS archive_records, CAST(sum(il) AS BIGINT) AS live_records,
       CAST(sum(ia * il) AS BIGINT) AS overlap_records,
       max(CASE WHEN ia = 1 THEN "offset" END) AS archive_last,
       min(CASE WHEN il = 1 THEN "offset" END) AS live_first,
       max("offset") - min("offset") + 1 - count(*) AS uncovered
FROM u GROUP BY topic, "partition"
"""
