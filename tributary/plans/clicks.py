"""Jobs on the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.funnel import daily_funnel
from tributary.plans.common import start_run, table

CLICKSTREAM_FUNNEL_SQL = """
WITH e AS (
  SELECT user_id, event_type, CAST(ts AS TIMESTAMP) AS ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), v AS (
  SELECT user_id, CAST(ts AS DATE) AS entry_date, min(ts) AS viewed FROM e WHERE event_type = 'view' GROUP BY 1, 2
), c AS (
  SELECT v.*, (SELECT min(ts) FROM e WHERE e.user_id = v.user_id AND event_type = 'click'
               AND ts > viewed AND ts <= viewed + INTERVAL 24 HOUR) AS clicked
  FROM v
), b AS (
  SELECT c.*, (SELECT min(ts) FROM e WHERE e.user_id = c.user_id AND event_type = 'purchase'
               AND ts > clicked AND ts <= viewed + INTERVAL 24 HOUR) AS bought
  FROM c
)
SELECT entry_date, count(*) AS viewers, count(clicked) AS clickers, count(bought) AS buyers FROM b GROUP BY 1
"""


def clickstream_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, how many users viewed, then clicked, then purchased within 24 hours."""
    start_run(spark, "clickstream_funnel")
    return daily_funnel(table(spark, tables_dir, "events"))
