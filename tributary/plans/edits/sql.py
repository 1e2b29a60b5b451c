"""Reference SQL (DuckDB dialect) stating what the edit jobs return.

The payload rules are spelled out field by field: a payload counts only when it is a
JSON object; a field of the wrong JSON type is NULL; a text field given a number,
boolean, object or array holds that value's JSON text; integers must fit 32 bits.
The column expressions are generated from the payload schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tributary.plans.edits.jobs import EDIT_SCHEMA, GEOCODING

PAYLOAD = "p.payload"
IS_OBJECT = f"(CASE WHEN json_valid({PAYLOAD}) THEN json_type({PAYLOAD}) = 'OBJECT' ELSE false END)"


def _field(path: str, data_type: T.DataType, source: str = PAYLOAD) -> str:
    kind = f"json_type({source}, '{path}')"
    if isinstance(data_type, T.StringType):
        return (
            f"CASE {kind} WHEN 'VARCHAR' THEN json_extract_string({source}, '{path}') WHEN 'NULL' THEN NULL "
            f"ELSE CAST(json_extract({source}, '{path}') AS VARCHAR) END"
        )
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({source}, '{path}') AS INTEGER) END"
    if isinstance(data_type, T.DoubleType):
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({source}, '{path}') AS DOUBLE) END"
    if isinstance(data_type, T.BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST(json_extract({source}, '{path}') AS BOOLEAN) END"
    if isinstance(data_type, T.StructType):
        members = ", ".join(f'"{f.name}" := {_field(f"{path}.{f.name}", f.dataType, source)}' for f in data_type.fields)
        return f"CASE WHEN {kind} = 'OBJECT' THEN struct_pack({members}) END"
    raise TypeError(data_type)


def _payload_column(f: T.StructField) -> str:
    return f'CASE WHEN {IS_OBJECT} THEN {_field(f"$.{f.name}", f.dataType)} END AS "{f.name}"'


# Bus messages with the payload decoded as UTF-8 text.
MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, decode(value) AS payload
FROM edit_messages
"""

BRONZE_SQL = (
    "SELECT p.kafka_timestamp, "
    + ", ".join(_payload_column(f) for f in EDIT_SCHEMA.fields)
    + f" FROM ({MESSAGES_SQL}) p"
)

# Edit time text 'yyyy-MM-ddTHH:mm:ss.SSS' plus 'Z' or +HH[MM], as an instant in whole seconds.
_TS = "b.\"timestamp\""
EDIT_TIME = f"""
CASE WHEN regexp_full_match({_TS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}(Z|[+-][0-9]{{2}}([0-9]{{2}})?)')
THEN try_strptime(substr({_TS}, 1, 19), '%Y-%m-%dT%H:%M:%S')
     - to_minutes(CAST(CASE WHEN substr({_TS}, 24, 1) = 'Z' THEN 0
                  ELSE (CASE WHEN substr({_TS}, 24, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr({_TS}, 25, 2) AS INTEGER) * 60
                          + COALESCE(TRY_CAST(NULLIF(substr({_TS}, 27, 2), '') AS INTEGER), 0)) END AS BIGINT))
END
"""

SILVER_SQL = f"""
SELECT b.wikipedia, b.isAnonymous, b.namespace, b.page, b.pageURL, b.geocoding,
       CAST({EDIT_TIME} AS TIMESTAMP) AS "timestamp", b."user"
FROM ({BRONZE_SQL}) b
"""

COUNTRY_TOTALS_SQL = f"""
SELECT s.geocoding.countryCode3 AS countryCode, count(*) AS total
FROM ({SILVER_SQL}) s
WHERE s.namespace = 'article' AND s.isAnonymous AND s.geocoding.countryCode3 <> 'null'
GROUP BY 1
ORDER BY total DESC
"""

ANONYMOUS_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, s."timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, s."timestamp") + INTERVAL 1 HOUR AS window_end,
       s.geocoding.countryCode3 AS countryCode, count(*) AS edits
FROM ({SILVER_SQL}) s
WHERE s.namespace = 'article' AND s.isAnonymous AND s.geocoding.countryCode3 <> 'null' AND s."timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

HOURLY_BY_WIKI_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, s."timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, s."timestamp") + INTERVAL 1 HOUR AS window_end,
       s.wikipedia, count(*) AS edits
FROM ({SILVER_SQL}) s
WHERE s."timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

ROBOT_SHARE_SQL = f"""
SELECT wikipedia, count(*) AS edits,
       count(*) FILTER (isRobot IS TRUE) AS robot,
       count(*) FILTER (isAnonymous IS TRUE) AS anonymous,
       count(*) - count(*) FILTER (isRobot IS TRUE) - count(*) FILTER (isAnonymous IS TRUE)
         + count(*) FILTER (isRobot IS TRUE AND isAnonymous IS TRUE) AS other
FROM ({BRONZE_SQL}) b
GROUP BY wikipedia
"""

TOP_PAGES_SQL = f"""
WITH counts AS (
  SELECT wikipedia, page, count(*) AS edits FROM ({SILVER_SQL}) s
  WHERE wikipedia IS NOT NULL AND page IS NOT NULL GROUP BY wikipedia, page
), ranked AS (
  SELECT wikipedia, CAST(row_number() OVER (PARTITION BY wikipedia ORDER BY edits DESC, page) AS INTEGER) AS rank,
         page, edits
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

UNIQUE_BRONZE_SQL = BRONZE_SQL.replace(
    "FROM edit_messages", 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM edit_messages)'
)

DELIVERY_DELAY_SQL = f"""
WITH timed AS (
  SELECT b.wikipedia,
         epoch_us(b.kafka_timestamp) // 1000000 - epoch_us(CAST({EDIT_TIME} AS TIMESTAMP)) // 1000000 AS delay
  FROM ({BRONZE_SQL}) b
)
SELECT wikipedia, count(*) AS edits, count(*) FILTER (delay > 3600) AS late_edits, max(delay) AS max_delay_seconds
FROM timed WHERE delay IS NOT NULL GROUP BY wikipedia
"""

MALFORMED_SQL = f"""
SELECT p.topic, p."partition", p."offset", p.kafka_timestamp, p.payload AS value_text
FROM ({MESSAGES_SQL}) p
WHERE p.payload IS NULL OR NOT {IS_OBJECT}
"""

TEXT_LOSSES_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS window_start, time_bucket(INTERVAL 1 HOUR, kafka_timestamp) + INTERVAL 1 HOUR AS window_end,
       wikipedia, page, count(*) AS edits, CAST(sum(delta) AS BIGINT) AS delta_sum
FROM ({UNIQUE_BRONZE_SQL}) b WHERE wikipedia IS NOT NULL AND page IS NOT NULL AND delta IS NOT NULL
GROUP BY ALL HAVING sum(delta) <= -500
"""

_DECLARED = ", ".join([f"'{f.name}'" for f in EDIT_SCHEMA] + [f"'geocoding.{f.name}'" for f in GEOCODING])
PAYLOAD_FIELDS_SQL = f"""
WITH fields AS (
  SELECT DISTINCT n, kafka_timestamp, replace(regexp_replace(fullkey[3:], '\\[[0-9]+\\]', '[]', 'g'), '"', '') AS path,
         CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM (SELECT row_number() OVER () AS n, p.kafka_timestamp, p.payload FROM ({MESSAGES_SQL}) p WHERE {IS_OBJECT}) m, json_tree(m.payload) t
  WHERE fullkey <> '$'
)
SELECT path, json_type, path IN ({_DECLARED}) AS declared, count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM fields GROUP BY path, json_type
"""

REFERENCE_SQL = {
    "edits_payload_fields": PAYLOAD_FIELDS_SQL,
    "edits_text_losses": TEXT_LOSSES_SQL,
    "edits_bronze": BRONZE_SQL,
    "edits_silver": SILVER_SQL,
    "edits_gold": COUNTRY_TOTALS_SQL,
    "anonymous_edits_hourly": ANONYMOUS_HOURLY_SQL,
    "edits_hourly_by_wiki": HOURLY_BY_WIKI_SQL,
    "edits_robot_share": ROBOT_SHARE_SQL,
    "edits_top_pages": TOP_PAGES_SQL,
    "edits_malformed_messages": MALFORMED_SQL,
    "edits_unique_messages": UNIQUE_BRONZE_SQL,
    "edits_delivery_delay": DELIVERY_DELAY_SQL,
}
