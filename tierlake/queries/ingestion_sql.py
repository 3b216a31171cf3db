"""DuckDB SQL for the expected results of the ingestion queries."""

from tierlake.queries.shared_sql import VALID_LINES, LINE_FIELDS, PARSED_LINES

BRONZE_INGEST = f"""
SELECT if(good, user_id, NULL) AS user_id, if(good, subscription_tier, NULL) AS subscription_tier,
       transaction_date, if(good, NULL, raw_line) AS corrupt_record
FROM {PARSED_LINES}
"""

LANDING_SCHEMA_INFERENCE = f"""
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(*) AS lines_present, count(*) - count(kind) AS lines_null
FROM (SELECT field_name, nullif(value_type, 'NULL') AS kind FROM {LINE_FIELDS})
GROUP BY field_name
"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT user_id, subscription_tier, transaction_date, channel, billing_cycle,
       CASE WHEN json_type(doc, '$.billing.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.billing.amount')::DOUBLE END AS billing_amount,
       CASE WHEN json_type(doc, '$.addons') = 'ARRAY'
            THEN json_array_length(doc, '$.addons')::INT END AS addon_count
FROM {VALID_LINES}
"""

LANDING_QUARANTINE = f"""
SELECT file_name, line_no,
       CASE WHEN doc IS NULL THEN 'not_json_object'
            WHEN NOT good THEN 'bad_date'
            WHEN replace(coalesce(user_id, ''), ' ', '') = '' THEN 'no_user'
            WHEN replace(coalesce(subscription_tier, ''), ' ', '') = '' THEN 'no_tier'
            WHEN transaction_date IS NULL THEN 'no_date' END AS reason,
       raw_line
FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

QUARANTINE_REPLAY = rf"""
WITH mended AS (
    SELECT file_name, line_no, user_id,
           if(trim(subscription_tier, ' ') <> '', subscription_tier, doc ->> '$.plan') AS tier,
           CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d\d\d\d')
                THEN try_strptime(date_text, '%d/%m/%Y')::DATE
                WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%SZ')::DATE
                ELSE transaction_date END AS day,
           trim(user_id, ' ') <> '' AND trim(tier, ' ') <> '' AND day IS NOT NULL AS complete
    FROM {PARSED_LINES} SEMI JOIN ({LANDING_QUARANTINE}) USING (file_name, line_no))
SELECT file_name, line_no, if(complete, 'recovered', 'held') AS outcome,
       if(complete, user_id, NULL) AS user_id, if(complete, tier, NULL) AS subscription_tier,
       if(complete, day, NULL) AS transaction_date
FROM mended
"""

LANDING_JSON_EXPORT = (
    "SELECT user_id, subscription_tier, transaction_date FROM subscription_events"
)

UNION_DRIFTED_FEEDS = f"""
SELECT user_id, subscription_tier, transaction_date, landed_at, channel, file_name,
       'landing' AS origin
FROM {VALID_LINES}
UNION ALL BY NAME
SELECT *, 'bronze' AS origin FROM subscription_events
"""
