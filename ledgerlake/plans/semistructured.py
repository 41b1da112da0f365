"""Semi-structured inputs: app event payloads, customer profiles and shopping-session action lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsontext
from ..functions.parse import state_code
from ..operators.aggregates import token_counts
from ..operators.ranking import pick_per_key
from ..session import work_dir
from ..sources.sinks import write_overwrite
from .ledger import Tables

# Declared payload fields of an app event and their JSON types.
EVENT_PAYLOAD_FIELDS = {
    "device": "string",
    "app_version": "string",
    "meta": "object",
    "meta.ip": "string",
    "meta.lang": "string",
}
EVENT_COLUMNS = ["event_id", "customer_id", "event_ts", "device", "app_version", "ip", "lang", "parse_failed", "reason"]

# Declared profile fields and their JSON types.
PROFILE_FIELDS = {"tier": "string", "email_opt_in": "boolean", "tags": "array<string>"}


def flatten_events(events: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Parse payloads into typed columns; malformed payloads get null fields, ``parse_failed`` and a reason."""
    v = jsontext.parsed("payload_json")
    ok = jsontext.well_formed(v, EVENT_PAYLOAD_FIELDS)
    cols = [
        "event_id", "customer_id", "event_ts",
        F.when(ok, jsontext.field(v, "device", "string")).alias("device"),
        F.when(ok, jsontext.field(v, "app_version", "string")).alias("app_version"),
        F.when(ok, jsontext.field(v, "meta.ip", "string")).alias("ip"),
        F.when(ok, jsontext.field(v, "meta.lang", "string")).alias("lang"),
        (~ok).alias("parse_failed"),
        F.when(~ok, F.lit("malformed_json")).alias("reason"),
    ]
    if keep_payload:
        cols.append("payload_json")
    return events.select(*cols)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id: rows sharing an event_id are redelivered copies."""
    return events.dropDuplicates(["event_id"])


def event_payload_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated app events with parsed payload columns; parsed rows and malformed rows are written apart.

    Malformed rows keep their raw payload in the quarantine output.
    """
    flat = flatten_events(dedupe_events(Tables(spark, base).app_events), keep_payload=True)
    out = work_dir(spark, "event_payload_flatten")
    write_overwrite(flat, out, ["parse_failed"])
    return spark.read.schema(flat.schema).parquet(out).select(*EVENT_COLUMNS)


EVENT_OK_SQL = """
(payload_json IS NOT NULL AND json_valid(payload_json) AND json_type(payload_json) = 'OBJECT'
 AND coalesce(json_type(payload_json, '$.device'), 'NULL') IN ('VARCHAR', 'NULL')
 AND coalesce(json_type(payload_json, '$.app_version'), 'NULL') IN ('VARCHAR', 'NULL')
 AND coalesce(json_type(payload_json, '$.meta'), 'NULL') IN ('OBJECT', 'NULL')
 AND coalesce(json_type(payload_json, '$.meta.ip'), 'NULL') IN ('VARCHAR', 'NULL')
 AND coalesce(json_type(payload_json, '$.meta.lang'), 'NULL') IN ('VARCHAR', 'NULL'))"""

EVENT_PAYLOAD_FLATTEN_SQL = f"""
SELECT event_id, customer_id, event_ts,
       CASE WHEN ok THEN json_extract_string(payload_json, '$.device') END AS device,
       CASE WHEN ok THEN json_extract_string(payload_json, '$.app_version') END AS app_version,
       CASE WHEN ok THEN json_extract_string(payload_json, '$.meta.ip') END AS ip,
       CASE WHEN ok THEN json_extract_string(payload_json, '$.meta.lang') END AS lang,
       NOT ok AS parse_failed, CASE WHEN NOT ok THEN 'malformed_json' END AS reason
FROM (SELECT *, CASE WHEN payload_json IS NOT NULL AND json_valid(payload_json) THEN {EVENT_OK_SQL} ELSE FALSE END AS ok
      FROM (SELECT DISTINCT * FROM app_events))"""


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """The latest profile row per customer id (greatest ``updated_at``)."""
    return pick_per_key(profiles, ["customer_id"], ["updated_at"], columns=["updated_at", "profile_json", "interests"])


def profile_tags_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per tag of each customer's latest well-formed profile, with tier and e-mail opt-in.

    Malformed profiles give no rows and are written to a quarantine dataset with reason ``malformed_json``.
    """
    latest = latest_profiles(Tables(spark, base).customer_profiles)
    v = jsontext.parsed("profile_json")
    ok = jsontext.well_formed(v, PROFILE_FIELDS)
    parsed = latest.select(
        "customer_id", "profile_json", ok.alias("_ok"),
        jsontext.field(v, "tier", "string").alias("tier"),
        jsontext.field(v, "email_opt_in", "boolean").alias("email_opt_in"),
        jsontext.field(v, "tags", "array<string>").alias("tags"),
    )
    bad = parsed.where(~F.col("_ok")).select("customer_id", "profile_json", F.lit("malformed_json").alias("reason"))
    write_overwrite(bad, work_dir(spark, "profile_quarantine"))
    good = parsed.where(F.col("_ok"))
    return good.select("customer_id", "tier", "email_opt_in", F.explode("tags").alias("tag"))


PROFILE_TAGS_EXPLODE_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
                 FROM customer_profiles) WHERE rn = 1),
checked AS (
  SELECT *, CASE WHEN profile_json IS NOT NULL AND json_valid(profile_json) THEN
      json_type(profile_json) = 'OBJECT'
      AND coalesce(json_type(profile_json, '$.tier'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(profile_json, '$.email_opt_in'), 'NULL') IN ('BOOLEAN', 'NULL')
      AND coalesce(json_type(profile_json, '$.tags'), 'NULL') IN ('ARRAY', 'NULL')
      ELSE FALSE END AS ok
  FROM latest)
SELECT customer_id, json_extract_string(profile_json, '$.tier') AS tier,
       CAST(json_extract(profile_json, '$.email_opt_in') AS BOOLEAN) AS email_opt_in, tag
FROM checked, unnest(CAST(json_extract(profile_json, '$.tags') AS VARCHAR[])) AS u(tag)
WHERE ok"""


def profile_interests_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per declared interest of each customer's latest profile; null elements kept, empty lists none."""
    latest = latest_profiles(Tables(spark, base).customer_profiles)
    return latest.select("customer_id", F.explode("interests").alias("interest"))


PROFILE_INTERESTS_EXPLODE_SQL = """
SELECT customer_id, unnest(interests) AS interest FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customer_profiles)
WHERE rn = 1"""


def session_action_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Each session's comma-separated actions as a list, pieces as sent (empty pieces kept)."""
    s = Tables(spark, base).cart_sessions
    actions = F.split(F.col("actions_csv"), ",", -1)
    return s.select(
        "session_id", "customer_id", actions.alias("actions"),
        F.when(F.col("actions_csv").isNotNull(), F.size(actions)).cast("int").alias("n_actions"),
    )


SESSION_ACTION_ARRAYS_SQL = """
SELECT session_id, customer_id, string_split(actions_csv, ',') AS actions,
       CAST(len(string_split(actions_csv, ',')) AS INT) AS n_actions FROM cart_sessions"""


def session_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each normalized action per normalized state, repeats within a session counting."""
    s = Tables(spark, base).cart_sessions.withColumn("state", state_code("state"))
    return token_counts(s, ["state"], "actions_csv", ",", "action", "action_count")


SESSION_ACTION_COUNTS_SQL = """
SELECT state, action, count(*) AS action_count FROM (
  SELECT nullif(upper(trim(state)), '') AS state, nullif(lower(trim(unnest(string_split(actions_csv, ',')))), '') AS action
  FROM cart_sessions) WHERE action IS NOT NULL GROUP BY 1, 2"""


def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per state, and those that viewed, then added to the cart, then checked out, in this order."""
    pieces = F.transform(F.split("actions_csv", ",", -1), lambda a: F.lower(F.trim(a)))
    steps = F.concat(F.lit(","), F.array_join(pieces, ","), F.lit(","))
    s = Tables(spark, base).cart_sessions.select(state_code("state").alias("state"), steps.alias("steps"))
    return s.groupBy("state").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("steps").contains(",view,")).alias("viewed_sessions"),
        F.count_if(F.col("steps").rlike("(?s),view,(.*,)?cart,")).alias("carted_sessions"),
        F.count_if(F.col("steps").rlike("(?s),view,(.*,)?cart,(.*,)?checkout,")).alias("checkout_sessions"),
    )


SESSION_FUNNEL_SQL = """
WITH steps AS (
  SELECT nullif(upper(trim(state)), '') AS state,
         list_transform(string_split(actions_csv, ','), lambda x: lower(trim(x))) AS a FROM cart_sessions),
viewed AS (SELECT state, a, list_position(a, 'view') AS v FROM steps),
carted AS (SELECT *, CASE WHEN v > 0 THEN list_position(a[v:], 'cart') END AS c FROM viewed)
SELECT state, count(*) AS sessions, count(*) FILTER (WHERE v > 0) AS viewed_sessions,
       count(*) FILTER (WHERE c > 0) AS carted_sessions,
       count(*) FILTER (WHERE c > 0 AND list_position(a[v + c - 1:], 'checkout') > 0) AS checkout_sessions
FROM carted GROUP BY state"""
