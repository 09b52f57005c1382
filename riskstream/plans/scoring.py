"""Transaction scoring job: decisions for a batch of requests, written by request_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskstream.operators import scoring as scoring_ops
from riskstream.plans.common import CLEAN_REQUESTS_SQL, DECODED_CLICKS_SQL, clicks, prepare, with_ctes
from riskstream.plans.features import history, requests
from riskstream.session import run_folder
from riskstream.sources import sinks

DECISION_COLUMNS = ["request_id", "user_id", "live_count", "stored_count", "click_count",
                    "source", "decision"]


def transaction_scoring_job(spark: SparkSession, base_dir: str,
                            target: str | None = None) -> DataFrame:
    """Approve or reject each request by the user's click count as of request time.

    Decisions are published as a new version of ``target`` (a fresh folder below the
    checkpoint root when not given), one row per request_id, and returned as read back.
    """
    prepare(spark)
    reqs = requests(spark, base_dir).select("request_id", "user_id", "requested_at")
    scored = scoring_ops.score_transactions(reqs, clicks(spark, base_dir),
                                            history(spark, base_dir))
    return sinks.publish_table(scored.select(*DECISION_COLUMNS), target or run_folder(spark, "transaction_decisions"))


# Reference SQL (DuckDB) for the job above; see riskstream.plans.common.
TRANSACTION_SCORING_JOB_SQL = with_ctes(DECODED_CLICKS_SQL, CLEAN_REQUESTS_SQL) + """,
last_click AS (
    SELECT r.request_id, max(c.row_time) AS last_time
    FROM requests r JOIN valid_clicks c ON c.user_id = r.user_id AND c.row_time <= r.requested_at
    GROUP BY r.request_id
),
live AS (
    SELECT l.request_id, count(c.action) AS live_count
    FROM last_click l JOIN requests r USING (request_id)
    JOIN valid_clicks c ON c.user_id = r.user_id AND c.row_time <= r.requested_at
     AND c.row_time >= make_timestamp(CAST(floor(epoch_us(l.last_time) / 10000000) AS BIGINT) * 10000000)
    GROUP BY l.request_id
),
last_feature AS (
    SELECT r.request_id, max(f.event_timestamp) AS ts
    FROM requests r JOIN user_features f ON f.user_id = r.user_id AND f.event_timestamp <= r.requested_at
    GROUP BY r.request_id
),
stored AS (
    SELECT l.request_id, max(f.click_count) AS stored_raw
    FROM last_feature l JOIN requests r USING (request_id)
    JOIN user_features f ON f.user_id = r.user_id AND f.event_timestamp = l.ts
    GROUP BY l.request_id
),
combined AS (
    SELECT r.request_id, r.user_id, lv.live_count,
        CASE WHEN s.stored_raw <> 0 THEN s.stored_raw END AS stored_count
    FROM requests r LEFT JOIN live lv USING (request_id) LEFT JOIN stored s USING (request_id)
)
SELECT request_id, user_id, live_count, stored_count,
    coalesce(live_count, stored_count) AS click_count,
    CASE WHEN live_count IS NOT NULL THEN 'live' WHEN stored_count IS NOT NULL THEN 'stored' END AS source,
    CASE WHEN coalesce(live_count, stored_count) IS NULL THEN 'APPROVED_NO_ACTIVITY'
         WHEN coalesce(live_count, stored_count) > 10 THEN 'REJECTED' ELSE 'APPROVED' END AS decision
FROM combined"""
