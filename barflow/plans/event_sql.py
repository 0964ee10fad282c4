"""DuckDB SQL stating what the notification and extraction jobs return, used to test them."""

# URL decoding: '+' is a space; DuckDB's url_decode keeps '+', so it is replaced first.
RECORDS = """
WITH ev_ok AS (SELECT delivery_id, message_id, payload FROM arrival_events WHERE json_valid(payload)),
ev_idx AS (SELECT delivery_id, message_id, payload,
             unnest(range(CAST(coalesce(json_array_length(payload, '$.Records'), 0) AS BIGINT))) AS i
      FROM ev_ok),
ev_rec AS (SELECT delivery_id, message_id, CAST(i AS INTEGER) AS record_no,
             json_extract(payload, '$.Records[' || i || ']') AS rec FROM ev_idx),
ev_fields AS (SELECT delivery_id, message_id, record_no,
             json_extract_string(rec, '$.s3.bucket.name') AS bucket,
             url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS object_key,
             json_extract_string(rec, '$.s3.object.versionId') AS vid,
             CAST(json_extract(rec, '$.s3.object.size') AS BIGINT) AS size,
             CAST(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ) AS event_time
      FROM ev_rec),
recs AS (SELECT *, CASE WHEN regexp_full_match(coalesce(vid, ''), '[0-9a-fA-F]{1,16}')
                     THEN CAST(CAST(CAST('0x' || vid AS UBIGINT) AS HUGEINT)
                               - CASE WHEN CAST('0x' || vid AS UBIGINT) >= 9223372036854775808
                                      THEN 18446744073709551616 ELSE 0 END AS BIGINT) END AS version_id
      FROM ev_fields)
"""

ARRIVAL_OBJECTS = RECORDS + """
SELECT delivery_id, message_id, record_no, bucket, object_key, version_id, size, event_time FROM recs
"""

LANDING_FILTER = RECORDS + """
SELECT delivery_id, record_no, object_key FROM recs
WHERE starts_with(object_key, 'landing/') AND ends_with(object_key, '.csv')
"""

TRUSTED_KEYS = RECORDS + """
SELECT DISTINCT object_key,
       replace(replace(replace(object_key, 'landing', 'trusted'), '.csv', '.parquet'), 'raw_', 'clean_') AS trusted_key
FROM recs WHERE starts_with(object_key, 'landing/') AND ends_with(object_key, '.csv')
"""

ARRIVAL_EVENT_DEDUP = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) AS k,
                  count(*) OVER (PARTITION BY message_id) AS deliveries
           FROM arrival_events)
SELECT message_id, delivery_id, received_at AS first_received_at, deliveries, json_valid(payload) AS payload_ok
FROM o WHERE k = 1
"""

LANDING_KEYS = """
SELECT request_id, 'landing/' || strftime(as_of, '%d-%m-%Y') || '/raw_' || replace(symbol, '.SA', '') || '.csv'
       AS object_key
FROM extraction_requests
"""

SNAPSHOT = """
WITH req AS (SELECT request_id, requested_at, symbol, as_of, as_of - 1 AS cutoff,
                  CAST((as_of - 1) - INTERVAL 10 YEAR AS DATE) AS start
           FROM extraction_requests),
m AS (SELECT req.request_id, d.symbol, d.date, d.updated_at, d.volume,
             CASE WHEN NOT isfinite(d.open) AND NOT isinf(d.open) THEN NULL ELSE d.open END AS open,
             CASE WHEN NOT isfinite(d.high) AND NOT isinf(d.high) THEN NULL ELSE d.high END AS high,
             CASE WHEN NOT isfinite(d.low) AND NOT isinf(d.low) THEN NULL ELSE d.low END AS low,
             CASE WHEN NOT isfinite(d.close) AND NOT isinf(d.close) THEN NULL ELSE d.close END AS close,
             row_number() OVER (PARTITION BY req.request_id, d.date ORDER BY d.updated_at DESC) AS k
      FROM req JOIN daily_prices d ON d.symbol = req.symbol AND d.date > req.start AND d.date <= req.cutoff
                                AND d.updated_at <= req.requested_at),
snap AS (SELECT * FROM m WHERE k = 1),
st AS (SELECT req.*, coalesce(c.n, 0) AS row_count,
              CASE WHEN coalesce(c.n, 0) > 0 THEN 200 ELSE 404 END AS status_code,
              'landing/' || strftime(req.as_of, '%d-%m-%Y') || '/raw_' || replace(req.symbol, '.SA', '') || '.csv' AS key
       FROM req LEFT JOIN (SELECT request_id, count(*) AS n FROM snap GROUP BY request_id) c USING (request_id))
"""

HISTORY_SNAPSHOT = SNAPSHOT + """
SELECT request_id, symbol, date, open, high, low, close, volume, updated_at FROM snap
"""

SNAPSHOT_STATUS = SNAPSHOT + "SELECT request_id, CAST(status_code AS INTEGER) AS status_code, row_count FROM st"

DAILY_EXTRACTION = SNAPSHOT + """
SELECT request_id, symbol, as_of, CAST(status_code AS INTEGER) AS status_code, row_count,
       CASE WHEN status_code = 200 THEN key END AS object_key
FROM st
"""

REQUEST_OUTCOMES_BY_DAY = SNAPSHOT + """
SELECT as_of, count(*) AS requests, count(*) FILTER (WHERE status_code = 200) AS ok,
       count(*) FILTER (WHERE status_code = 404) AS not_found, count(DISTINCT symbol) AS symbols
FROM st GROUP BY as_of
"""

EXTRACTION_RECONCILIATION = SNAPSHOT + """,
ex AS (SELECT DISTINCT key AS object_key FROM st WHERE status_code = 200),
la AS (SELECT DISTINCT object_key FROM landing_lines)
SELECT coalesce(ex.object_key, la.object_key) AS object_key, ex.object_key IS NOT NULL AS in_requests,
       la.object_key IS NOT NULL AS in_landing
FROM ex FULL OUTER JOIN la ON ex.object_key = la.object_key
WHERE ex.object_key IS NULL OR la.object_key IS NULL
"""
