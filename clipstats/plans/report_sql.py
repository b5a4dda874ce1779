"""SQL statements (DuckDB dialect) of what the main reports compute.

Each constant is a standalone query over views named after the stored tables
(``raw_video_snapshots`` and friends).  They restate the rules independently
of the Spark code: integer formulas for the half-up rounding, plain window
functions for staging and deltas.  The test suite runs them with DuckDB and
compares results with the Spark jobs.  DuckDB takes the first of repeated JSON
keys where the jobs take the last, so inputs with repeated keys are outside
what these statements cover.
"""

from __future__ import annotations

_PARSED = r"""
parsed AS (
  SELECT
    json_extract_string(raw_payload, '$.video_id') AS video_id,
    json_extract_string(raw_payload, '$.channel_id') AS channel_id,
    json_extract_string(raw_payload, '$.title') AS video_title,
    json_extract_string(raw_payload, '$.channel_title') AS channel_title,
    json_extract_string(raw_payload, '$.description') AS video_description,
    CAST(regexp_replace(json_extract_string(raw_payload, '$.published_at'),
         '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP) AS published_at,
    COALESCE(CAST(json_extract_string(raw_payload, '$.view_count') AS BIGINT), 0) AS view_count,
    COALESCE(CAST(json_extract_string(raw_payload, '$.like_count') AS BIGINT), 0) AS like_count,
    COALESCE(CAST(json_extract_string(raw_payload, '$.comment_count') AS BIGINT), 0) AS comment_count,
    json_extract_string(raw_payload, '$.topic_categories[*]') AS topic_categories,
    CAST(json_extract_string(raw_payload, '$.snapshot_date') AS DATE) AS snapshot_date,
    CAST(json_extract_string(raw_payload, '$.extracted_at') AS TIMESTAMPTZ) AS extracted_at,
    execution_date, ingested_at, source_file, raw_payload
  FROM raw_video_snapshots
)"""

_STAGED = r"""
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY ingested_at DESC NULLS LAST, extracted_at DESC NULLS LAST,
               source_file DESC NULLS LAST, raw_payload DESC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
)"""

# Rate in units of 0.0001: (2 * n * 10^6 + v) // (2 * v), n = likes + comments.
_METRICS = r"""
prev AS (
  SELECT *,
    lag(snapshot_date) OVER w AS prev_snapshot_date,
    lag(view_count) OVER w AS prev_view_count,
    lag(like_count) OVER w AS prev_like_count,
    lag(comment_count) OVER w AS prev_comment_count
  FROM staged
  WINDOW w AS (PARTITION BY video_id, snapshot_date IS NULL ORDER BY snapshot_date)
),
metrics AS (
  SELECT video_id, channel_id, video_title, channel_title, published_at, snapshot_date,
    view_count, like_count, comment_count, topic_categories,
    CASE WHEN prev_view_count IS NULL THEN 0 ELSE greatest(view_count - prev_view_count, 0) END AS daily_views,
    CASE WHEN prev_like_count IS NULL THEN 0 ELSE greatest(like_count - prev_like_count, 0) END AS daily_likes,
    CASE WHEN prev_comment_count IS NULL THEN 0 ELSE greatest(comment_count - prev_comment_count, 0) END AS daily_comments,
    CAST(((2 * CAST(like_count + comment_count AS HUGEINT) * 1000000 + view_count)
          // (2 * nullif(view_count, 0))) AS DOUBLE) / 10000 AS engagement_rate_pct,
    prev_snapshot_date, prev_view_count, prev_like_count, prev_comment_count,
    CAST(date_diff('day', prev_snapshot_date, snapshot_date) AS INTEGER) AS gap_days
  FROM prev
),
fact AS (
  SELECT md5(COALESCE(video_id, '') || '|' || COALESCE(strftime(snapshot_date, '%Y-%m-%d'), '')) AS performance_pk,
    video_id, channel_id, snapshot_date, daily_views, daily_likes, daily_comments,
    view_count AS cumulative_views, like_count AS cumulative_likes, comment_count AS cumulative_comments,
    engagement_rate_pct
  FROM metrics
),
dim_channels AS (
  SELECT channel_id, channel_title, min(published_at) AS first_video_published_at,
    max(published_at) AS latest_video_published_at, count(DISTINCT video_id) AS total_tracked_videos,
    max(snapshot_date) AS last_telemetry_date
  FROM metrics GROUP BY channel_id, channel_title
),
dim_videos AS (
  SELECT video_id, channel_id, video_title, published_at, snapshot_date AS metadata_last_updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC NULLS LAST) AS rn FROM metrics
  ) WHERE rn = 1
)"""

_BASE = "WITH " + ",".join([_PARSED, _STAGED, _METRICS])


def _q(body: str) -> str:
    return _BASE + "\n" + body


DAILY_METRICS_SQL = _q("""
SELECT video_id, channel_id, video_title, channel_title, published_at, snapshot_date, view_count,
  like_count, comment_count, daily_views, daily_likes, daily_comments, engagement_rate_pct FROM metrics""")

PREVIOUS_OBSERVATION_SQL = _q("""
SELECT video_id, snapshot_date, prev_snapshot_date, gap_days, prev_view_count, prev_like_count,
  prev_comment_count FROM metrics""")

ENGAGEMENT_RATE_SQL = _q("SELECT video_id, snapshot_date, engagement_rate_pct FROM metrics")

PERFORMANCE_KEY_SQL = _q("SELECT video_id, snapshot_date, performance_pk FROM fact")

DIM_CHANNELS_SQL = _q("SELECT * FROM dim_channels")

DIM_VIDEOS_SQL = _q("SELECT * FROM dim_videos")

FACT_DAILY_PERFORMANCE_SQL = _q("SELECT * FROM fact")

LATEST_SNAPSHOT_SQL = _q("""
SELECT video_id, snapshot_date, daily_views FROM fact
WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact)""")

STAR_JOIN_SQL = _q("""
SELECT f.video_id, f.snapshot_date, v.video_title, c.channel_title, f.daily_views
FROM fact f JOIN dim_videos v ON f.video_id = v.video_id JOIN dim_channels c ON f.channel_id = c.channel_id""")

TOP_VIDEOS_BY_VELOCITY_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY f.daily_views DESC, f.video_id ASC NULLS LAST,
         c.channel_title ASC NULLS LAST) AS INTEGER) AS rank,
  f.video_id, v.video_title, c.channel_title, f.daily_views, f.cumulative_views, f.engagement_rate_pct
FROM fact f JOIN dim_videos v ON f.video_id = v.video_id JOIN dim_channels c ON f.channel_id = c.channel_id
WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM fact)
ORDER BY rank LIMIT 5""")

# Mean rate in units of 0.001: (2 * s + 10 * c) // (20 * c), s the summed rate units of 0.0001.
CHANNEL_ENGAGEMENT_SQL = _q("""
SELECT c.channel_title, count(DISTINCT f.video_id) AS active_videos,
  CAST(sum(f.daily_views) AS BIGINT) AS total_daily_views,
  CAST((2 * sum(CAST(round(f.engagement_rate_pct * 10000) AS HUGEINT)) + 10 * count(f.engagement_rate_pct))
       // nullif(20 * count(f.engagement_rate_pct), 0) AS DOUBLE) / 1000 AS avg_engagement_rate_pct,
  CAST(sum(f.cumulative_views) AS BIGINT) AS total_channel_views
FROM fact f JOIN dim_channels c ON f.channel_id = c.channel_id
WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM fact)
GROUP BY c.channel_title""")

LAYER_COUNTS_SQL = _q("""
SELECT 'raw' AS layer, count(*) AS row_count FROM raw_video_snapshots
UNION ALL SELECT 'dim_channels', count(*) FROM dim_channels
UNION ALL SELECT 'dim_videos', count(*) FROM dim_videos
UNION ALL SELECT 'fact', count(*) FROM fact""")

CHANNEL_DAILY_ROLLUP_SQL = _q("""
SELECT channel_id, snapshot_date, count(DISTINCT video_id) AS videos,
  CAST(sum(daily_views) AS BIGINT) AS daily_views, CAST(sum(daily_likes) AS BIGINT) AS daily_likes,
  CAST(sum(daily_comments) AS BIGINT) AS daily_comments, CAST(sum(view_count) AS BIGINT) AS cumulative_views
FROM metrics GROUP BY channel_id, snapshot_date""")

CHANNEL_WEEKLY_ROLLUP_SQL = _q("""
SELECT channel_id, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
  count(DISTINCT video_id) AS videos, count(*) AS observations,
  CAST(sum(daily_views) AS BIGINT) AS daily_views, CAST(sum(daily_likes) AS BIGINT) AS daily_likes,
  CAST(sum(daily_comments) AS BIGINT) AS daily_comments
FROM metrics GROUP BY 1, 2""")

TOP_VIDEOS_PER_CHANNEL_SQL = _q("""
SELECT channel_id, snapshot_date, rank, video_id, daily_views FROM (
  SELECT channel_id, snapshot_date, video_id, daily_views,
    CAST(row_number() OVER (PARTITION BY channel_id, snapshot_date
                            ORDER BY daily_views DESC, video_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM metrics) WHERE rank <= 3""")

ROLLING_7DAY_VIEWS_SQL = _q("""
SELECT video_id, snapshot_date,
  CAST(sum(daily_views) OVER w AS BIGINT) AS views_7d, CAST(count(*) OVER w AS INTEGER) AS obs_7d
FROM metrics
WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")

OBSERVATION_GAPS_SQL = _q("""
SELECT video_id, snapshot_date, prev_snapshot_date, gap_days, daily_views FROM metrics WHERE gap_days > 1""")

COUNTER_RESTATEMENTS_SQL = _q("""
SELECT * FROM (
  SELECT video_id, snapshot_date, 'views' AS counter, prev_view_count AS previous, view_count AS current,
    prev_view_count - view_count AS drop FROM metrics
  UNION ALL SELECT video_id, snapshot_date, 'likes', prev_like_count, like_count, prev_like_count - like_count FROM metrics
  UNION ALL SELECT video_id, snapshot_date, 'comments', prev_comment_count, comment_count,
    prev_comment_count - comment_count FROM metrics
) WHERE previous IS NOT NULL AND current < previous""")

VIDEO_LIFETIME_SUMMARY_SQL = _q("""
SELECT video_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS observations,
  CAST(sum(daily_views) AS BIGINT) AS total_daily_views, max(daily_views) AS peak_daily_views,
  arg_min(snapshot_date, (-daily_views, snapshot_date)) AS peak_date,
  arg_max(view_count, snapshot_date) AS latest_views
FROM metrics GROUP BY video_id""")

PUBLISH_AGE_CURVE_SQL = _q("""
SELECT CAST(date_diff('day', CAST(published_at AS DATE), snapshot_date) AS INTEGER) AS age_days,
  count(*) AS observations, CAST(sum(daily_views) AS BIGINT) AS total_daily_views,
  sum(daily_views) / count(*) AS mean_daily_views
FROM metrics WHERE published_at IS NOT NULL
  AND date_diff('day', CAST(published_at AS DATE), snapshot_date) >= 0
GROUP BY 1""")

VIEW_MILESTONES_SQL = _q("""
SELECT video_id, m.milestone, min(snapshot_date) AS first_reached_date
FROM metrics, (VALUES (1000), (10000), (100000), (1000000), (10000000)) AS m(milestone)
WHERE view_count >= m.milestone GROUP BY video_id, m.milestone""")

STALE_VIDEOS_SQL = _q("""
SELECT video_id, channel_id, metadata_last_updated_date AS last_seen,
  CAST(date_diff('day', metadata_last_updated_date, DATE '2026-08-29') AS INTEGER) AS days_since
FROM dim_videos WHERE metadata_last_updated_date < DATE '2026-08-29' - INTERVAL 7 DAYS""")

CHECK_NOT_FUTURE_SQL = _q("""
SELECT performance_pk, video_id, snapshot_date FROM fact WHERE snapshot_date > DATE '2026-08-30'""")

CHECK_NON_NEGATIVE_VIEWS_SQL = _q("""
SELECT performance_pk, video_id, snapshot_date, cumulative_views, daily_views FROM fact
WHERE cumulative_views < 0 OR daily_views < 0""")

CHECK_UNIQUE_KEY_SQL = _q("""
SELECT performance_pk, count(*) AS occurrences FROM fact WHERE performance_pk IS NOT NULL
GROUP BY performance_pk HAVING count(*) > 1""")

LATE_ARRIVAL_REPORT_SQL = "WITH " + _PARSED + """
SELECT snapshot_date, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', snapshot_date, CAST(ingested_at AS DATE)) > 0) AS rows_late,
  count(*) FILTER (WHERE date_diff('day', snapshot_date, CAST(ingested_at AS DATE)) > 2) AS rows_beyond_lookback,
  CAST(max(date_diff('day', snapshot_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_lag_days
FROM parsed GROUP BY snapshot_date"""

SNAPSHOT_DATE_MISMATCH_SQL = "WITH " + _PARSED + """
SELECT source_file, snapshot_date, execution_date, count(*) AS records,
  CAST(date_diff('day', execution_date, snapshot_date) AS INTEGER) AS days_off
FROM parsed WHERE snapshot_date <> execution_date GROUP BY source_file, snapshot_date, execution_date"""

LOAD_SUMMARY_SQL = """
SELECT execution_date, ingested_at, count(DISTINCT source_file) AS files_loaded, count(*) AS rows_loaded,
  'SUCCESS' AS status
FROM raw_video_snapshots GROUP BY execution_date, ingested_at"""

LANDING_MANIFEST_SQL = """
WITH firsts AS (SELECT source_file, min(ingested_at) AS first_at FROM raw_video_snapshots GROUP BY source_file)
SELECT r.source_file,
  CAST(regexp_extract(r.source_file, '(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS landing_date,
  count(DISTINCT r.raw_payload) FILTER (WHERE r.ingested_at = f.first_at) AS records_count,
  count(DISTINCT r.ingested_at) AS loads, min(r.ingested_at) AS first_loaded_at, max(r.ingested_at) AS last_loaded_at
FROM raw_video_snapshots r JOIN firsts f USING (source_file) GROUP BY r.source_file"""

DUPLICATE_LOAD_REPORT_SQL = "WITH " + _PARSED + """,
rows AS (SELECT execution_date, count(*) AS raw_rows,
  count(*) - count(DISTINCT (raw_payload, execution_date, ingested_at, source_file)) AS exact_repeat_rows
  FROM raw_video_snapshots GROUP BY execution_date),
reloaded AS (SELECT execution_date, count(*) FILTER (WHERE loads > 1) AS reloaded_files FROM (
  SELECT execution_date, source_file, count(DISTINCT ingested_at) AS loads FROM raw_video_snapshots
  GROUP BY 1, 2) GROUP BY 1),
extra AS (SELECT execution_date, CAST(sum(n - 1) AS BIGINT) AS extra_snapshots FROM (
  SELECT execution_date, video_id, snapshot_date, count(*) AS n FROM parsed GROUP BY 1, 2, 3) GROUP BY 1)
SELECT execution_date, raw_rows, COALESCE(reloaded_files, 0) AS reloaded_files, exact_repeat_rows,
  COALESCE(extra_snapshots, 0) AS extra_snapshots
FROM rows LEFT JOIN reloaded USING (execution_date) LEFT JOIN extra USING (execution_date)"""

SOURCE_FRESHNESS_SQL = """
SELECT max(ingested_at) AS max_ingested_at,
  CAST(floor(epoch(TIMESTAMP '2026-09-02 06:00:00') - epoch(max(ingested_at))) AS BIGINT) AS age_seconds,
  CASE WHEN max(ingested_at) IS NULL THEN 'error'
       WHEN TIMESTAMP '2026-09-02 06:00:00' - max(ingested_at) > INTERVAL 48 HOURS THEN 'error'
       WHEN TIMESTAMP '2026-09-02 06:00:00' - max(ingested_at) > INTERVAL 24 HOURS THEN 'warn'
       ELSE 'pass' END AS status
FROM raw_video_snapshots"""

READ_CHANNEL_REGISTRY_SQL = """
SELECT channel_id, COALESCE(name, 'Unknown') AS name, topic FROM channel_registry"""

_HISTORY = """
{name}_days AS ({per_day}),
{name}_marked AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NOT NULL
                  AND lag({value}) OVER w IS NOT DISTINCT FROM {value} THEN 0 ELSE 1 END AS is_new
  FROM {name}_days WINDOW w AS (PARTITION BY {key} ORDER BY snapshot_date)),
{name}_versions AS (
  SELECT *, sum(is_new) OVER (PARTITION BY {key} ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS ver
  FROM {name}_marked),
{name}_spans AS (
  SELECT {key}, ver, any_value({value}) AS {value}, min(snapshot_date) AS valid_from
  FROM {name}_versions GROUP BY {key}, ver),
{name} AS (
  SELECT {key}, {value}, valid_from,
    CAST(lead(valid_from) OVER w AS DATE) - 1 AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
  FROM {name}_spans WINDOW w AS (PARTITION BY {key} ORDER BY valid_from))"""

_CHANNEL_HISTORY = _HISTORY.format(
    name="channel_history", key="channel_id", value="channel_title",
    per_day="SELECT channel_id, snapshot_date, max(channel_title) AS channel_title FROM staged "
            "WHERE snapshot_date IS NOT NULL GROUP BY channel_id, snapshot_date",
)
_VIDEO_HISTORY = _HISTORY.format(
    name="video_history", key="video_id", value="video_title",
    per_day="SELECT video_id, snapshot_date, video_title FROM staged WHERE snapshot_date IS NOT NULL",
)

CHANNEL_TITLE_HISTORY_SQL = _BASE + "," + _CHANNEL_HISTORY + """
SELECT channel_id, channel_title, valid_from, valid_to, is_current FROM channel_history"""

VIDEO_TITLE_HISTORY_SQL = _BASE + "," + _VIDEO_HISTORY + """
SELECT video_id, video_title, valid_from, valid_to, is_current FROM video_history"""

FACT_WITH_TITLE_AS_OF_SQL = _BASE + "," + _CHANNEL_HISTORY + """
SELECT f.video_id, f.snapshot_date, f.channel_id, h.channel_title AS channel_title_as_of, f.daily_views
FROM fact f LEFT JOIN channel_history h ON f.channel_id = h.channel_id AND h.valid_from = (
  SELECT max(valid_from) FROM channel_history h2 WHERE h2.channel_id = f.channel_id AND h2.valid_from <= f.snapshot_date)"""

CHANNEL_TITLE_CONFLICTS_SQL = _q("""
SELECT 'title_shared' AS kind, channel_title AS name, count(DISTINCT channel_id) AS count FROM dim_channels
WHERE channel_title IS NOT NULL GROUP BY channel_title HAVING count(DISTINCT channel_id) > 1
UNION ALL
SELECT 'id_renamed', channel_id, count(*) FROM dim_channels GROUP BY channel_id HAVING count(*) > 1""")

STAR_JOIN_CURRENT_TITLES_SQL = _q("""
SELECT f.video_id, f.snapshot_date, v.video_title, c.channel_title, f.daily_views
FROM fact f JOIN dim_videos v ON f.video_id = v.video_id
JOIN (SELECT channel_id, channel_title FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id
          ORDER BY last_telemetry_date DESC NULLS LAST, channel_title DESC NULLS LAST) AS rn FROM dim_channels)
      WHERE rn = 1) c ON f.channel_id = c.channel_id""")

FIRST_WEEK_VIEWS_SQL = _q("""
SELECT l.video_id, l.channel_id, l.publish_date,
  CAST(COALESCE(sum(m.daily_views), 0) AS BIGINT) AS first_week_views, count(m.video_id) AS first_week_observations
FROM (SELECT video_id, channel_id, CAST(published_at AS DATE) AS publish_date FROM dim_videos
      WHERE CAST(published_at AS DATE) >= (SELECT min(snapshot_date) FROM metrics)) l
LEFT JOIN metrics m ON l.video_id IS NOT DISTINCT FROM m.video_id
  AND m.snapshot_date BETWEEN l.publish_date AND l.publish_date + 6
GROUP BY l.video_id, l.channel_id, l.publish_date""")

ENGAGEMENT_ROLLUP_SQL = _q("""
SELECT CASE grouping(channel_id, snapshot_date) WHEN 0 THEN 'channel_date' WHEN 1 THEN 'channel'
         WHEN 2 THEN 'date' ELSE 'all' END AS level,
  channel_id, snapshot_date, CAST(sum(daily_views) AS BIGINT) AS daily_views, count(DISTINCT video_id) AS videos
FROM metrics GROUP BY CUBE (channel_id, snapshot_date)""")

TOPIC_ENGAGEMENT_SQL = _q("""
SELECT topic, snapshot_date, count(DISTINCT video_id) AS videos, CAST(sum(daily_views) AS BIGINT) AS daily_views,
  CAST((2 * sum(CAST(round(engagement_rate_pct * 10000) AS HUGEINT)) + 10 * count(engagement_rate_pct))
       // nullif(20 * count(engagement_rate_pct), 0) AS DOUBLE) / 1000 AS avg_engagement_rate_pct
FROM (SELECT unnest(CASE WHEN len(list_distinct(topic_categories)) > 0 THEN list_distinct(topic_categories)
                    ELSE ['(none)'] END) AS topic, snapshot_date, video_id, daily_views, engagement_rate_pct
      FROM metrics)
GROUP BY topic, snapshot_date""")

CHANNEL_SHARE_OF_VIEWS_SQL = _q("""
SELECT channel_id, snapshot_date, daily_views,
  CASE WHEN sum(daily_views) OVER d <> 0 THEN daily_views / sum(daily_views) OVER d END AS share,
  CAST(dense_rank() OVER (PARTITION BY snapshot_date ORDER BY daily_views DESC) AS INTEGER) AS rank
FROM (SELECT channel_id, snapshot_date, CAST(sum(daily_views) AS BIGINT) AS daily_views FROM metrics GROUP BY 1, 2)
WINDOW d AS (PARTITION BY snapshot_date)""")

CHECK_NOT_NULL_SQL = _q("""
SELECT 'performance_pk' AS column_name, video_id, snapshot_date FROM fact WHERE performance_pk IS NULL
UNION ALL SELECT 'video_id', video_id, snapshot_date FROM fact WHERE video_id IS NULL
UNION ALL SELECT 'channel_id', video_id, snapshot_date FROM fact WHERE channel_id IS NULL
UNION ALL SELECT 'snapshot_date', video_id, snapshot_date FROM fact WHERE snapshot_date IS NULL""")

CHECK_RELATIONSHIPS_SQL = _q("""
SELECT 'video' AS relation, video_id, channel_id, snapshot_date FROM fact f
WHERE video_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_videos v WHERE v.video_id = f.video_id)
UNION ALL
SELECT 'channel', video_id, channel_id, snapshot_date FROM fact f
WHERE channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_channels c WHERE c.channel_id = f.channel_id)""")

VIEW_SPIKE_ANOMALIES_SQL = _q("""
SELECT video_id, snapshot_date, daily_views, baseline, sd FROM (
  SELECT video_id, snapshot_date, daily_views, avg(daily_views) OVER w AS baseline,
    stddev_pop(daily_views) OVER w AS sd, count(daily_views) OVER w AS n
  FROM metrics
  WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
WHERE n >= 3 AND daily_views > baseline + 3 * sd AND daily_views > baseline + 100""")

LOOKBACK_FILTER_SQL = _q("""
SELECT video_id, snapshot_date, daily_views FROM metrics,
  (SELECT max(snapshot_date) - 2 AS cutoff FROM parsed WHERE ingested_at < TIMESTAMP '2026-08-01 00:00:00') c
WHERE c.cutoff IS NULL OR snapshot_date >= c.cutoff""")


def _staged_subset(name: str, where: str) -> str:
    parsed = _PARSED.replace("parsed AS (", f"{name}_parsed AS (", 1).replace(
        "FROM raw_video_snapshots", f"FROM raw_video_snapshots WHERE {where}"
    )
    staged = _STAGED.replace("staged AS (", f"{name} AS (", 1).replace("FROM parsed", f"FROM {name}_parsed")
    return parsed + "," + staged


MERGE_UPSERT_SQL = "WITH " + _staged_subset("tgt", "execution_date <= DATE '2026-07-31'") + "," + _staged_subset(
    "src", "execution_date >= DATE '2026-07-25'") + """
SELECT video_id, snapshot_date, view_count, 'target' AS origin FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.video_id IS NOT DISTINCT FROM t.video_id
                  AND s.snapshot_date IS NOT DISTINCT FROM t.snapshot_date)
UNION ALL SELECT video_id, snapshot_date, view_count, 'source' FROM src"""

REGISTRY_COVERAGE_SQL = "WITH " + _PARSED + """,
ids AS (SELECT channel_id FROM channel_registry UNION SELECT channel_id FROM channel_responses
        UNION SELECT channel_id FROM parsed WHERE channel_id IS NOT NULL),
reg AS (SELECT channel_id, count(*) AS n FROM channel_registry GROUP BY 1),
data AS (SELECT channel_id, count(DISTINCT video_id) AS v, max(snapshot_date) AS d FROM parsed
         WHERE channel_id IS NOT NULL GROUP BY 1)
SELECT i.channel_id, reg.n IS NOT NULL AS in_registry,
  EXISTS (SELECT 1 FROM channel_responses r WHERE r.channel_id = i.channel_id) AS has_response,
  data.v IS NOT NULL AS in_data, COALESCE(reg.n, 0) AS registry_entries, COALESCE(data.v, 0) AS data_videos,
  data.d AS latest_data_date
FROM ids i LEFT JOIN reg USING (channel_id) LEFT JOIN data USING (channel_id)
WHERE i.channel_id IS NOT NULL"""

WITH_LINEAGE_SQL = r"""
WITH f AS (
  SELECT source_file,
    CASE WHEN regexp_matches(source_file, '(^|/)entity=[^/]*(/|$)')
         THEN regexp_extract(source_file, '(^|/)entity=([^/]*)(/|$)', 2) END AS entity,
    TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE)
      AS path_date,
    TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)payload_([0-9]+)\.json\.gz$', 2), '') AS BIGINT)
      AS payload_epoch,
    execution_date
  FROM raw_video_snapshots)
SELECT source_file, entity, path_date, payload_epoch, count(DISTINCT execution_date) AS stored_dates,
  COALESCE(bool_and(COALESCE(execution_date = path_date, false)), false) AS agrees
FROM f GROUP BY source_file, entity, path_date, payload_epoch"""

# --- extraction over captured responses ---------------------------------------

_PAGES = r"""
pages AS (
  SELECT run_id, playlist_id, page_no, json_extract(response, '$.items') AS items,
    COALESCE(json_array_length(json_extract(response, '$.items')), 0) AS n,
    COALESCE(json_extract_string(response, '$.nextPageToken'), '') = '' AS is_last
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, playlist_id, page_no ORDER BY fetched_at DESC) AS rn
        FROM playlist_pages) WHERE rn = 1),
marked AS (
  SELECT *,
    max(CASE WHEN n <= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, playlist_id ORDER BY page_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS empty_seen,
    COALESCE(max(CASE WHEN is_last THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, playlist_id ORDER BY page_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS last_before,
    COALESCE(sum(n) OVER (PARTITION BY run_id, playlist_id ORDER BY page_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
  FROM pages),
listing AS (
  SELECT run_id, playlist_id, CAST(offs + i + 1 AS INTEGER) AS position,
    json_extract_string(items, '$[' || i || '].contentDetails.videoId') AS video_id,
    json_extract_string(items, '$[' || i || '].contentDetails.videoPublishedAt') AS published_text
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM marked WHERE empty_seen = 0 AND last_before = 0))"""

_ITEMS = r"""
items AS (
  SELECT run_id, run_date, channel_id AS batch_channel_id,
    unnest(json_extract(response, '$.items[*]')) AS item
  FROM video_responses),
records AS (
  SELECT run_id, json_extract_string(item, '$.id') AS video_id,
    json_extract_string(item, '$.snippet.channelId') AS channel_id,
    json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
    json_extract_string(item, '$.snippet.title') AS title,
    json_extract_string(item, '$.snippet.description') AS description,
    json_extract_string(item, '$.snippet.publishedAt') AS published_at,
    COALESCE(CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT), 0) AS view_count,
    COALESCE(CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT), 0) AS like_count,
    COALESCE(CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT), 0) AS comment_count,
    COALESCE(json_extract_string(item, '$.topicDetails.topicCategories[*]'), []) AS topic_categories,
    strftime(run_date, '%Y-%m-%d') AS snapshot_date,
    '2026-08-30T02:00:00+00:00' AS extracted_at,
    batch_channel_id
  FROM items)"""

PLAYLIST_VIDEO_IDS_SQL = "WITH " + _PAGES + """
SELECT * FROM listing"""

TAKE_UNTIL_PUBLISHED_BEFORE_SQL = "WITH " + _PAGES + """,
stops AS (SELECT run_id, playlist_id, min(position) AS stop FROM listing
          WHERE TRY_CAST(published_text AS TIMESTAMPTZ) < TIMESTAMPTZ '2026-08-01 00:00:00+00'
          GROUP BY 1, 2)
SELECT l.* FROM listing l LEFT JOIN stops s USING (run_id, playlist_id)
WHERE s.stop IS NULL OR l.position < s.stop"""

BATCH_VIDEO_IDS_SQL = "WITH " + _PAGES + """
SELECT run_id, 'UC' || substr(playlist_id, 3) AS channel_id, CAST((position - 1) // 50 + 1 AS INTEGER) AS batch_no,
  string_agg(video_id, ',' ORDER BY position) AS video_ids, CAST(count(*) AS INTEGER) AS id_count
FROM listing GROUP BY 1, 2, 3"""

_RECORD_COLUMNS = (
    "run_id, video_id, channel_id, channel_title, title, description, published_at, view_count, "
    "like_count, comment_count, topic_categories, snapshot_date, extracted_at"
)

FLATTEN_VIDEO_ITEMS_SQL = "WITH " + _ITEMS + f"""
SELECT {_RECORD_COLUMNS} FROM records"""

HYDRATE_VIDEOS_SQL = "WITH " + _PAGES + "," + _ITEMS + f"""
SELECT {_RECORD_COLUMNS} FROM records r
WHERE EXISTS (SELECT 1 FROM listing l WHERE l.run_id = r.run_id AND l.video_id = r.video_id)"""

EXTRACTION_SUMMARY_SQL = "WITH " + _PAGES + "," + _ITEMS + """,
listed AS (SELECT run_id, 'UC' || substr(playlist_id, 3) AS channel_id, video_id FROM listing),
hydrated AS (SELECT * FROM records r
             WHERE EXISTS (SELECT 1 FROM listing l WHERE l.run_id = r.run_id AND l.video_id = r.video_id)),
disc AS (SELECT run_id, channel_id, count(*) AS n FROM listed GROUP BY 1, 2),
ext AS (SELECT run_id, batch_channel_id AS channel_id, count(*) AS n FROM hydrated GROUP BY 1, 2),
miss AS (SELECT run_id, channel_id, count(*) AS n FROM (SELECT DISTINCT run_id, channel_id, video_id FROM listed) l
         WHERE NOT EXISTS (SELECT 1 FROM hydrated h WHERE h.run_id = l.run_id AND h.video_id = l.video_id)
         GROUP BY 1, 2),
keys AS (SELECT run_id, channel_id FROM disc UNION SELECT run_id, channel_id FROM ext)
SELECT k.run_id, k.channel_id, COALESCE(disc.n, 0) AS ids_discovered, COALESCE(ext.n, 0) AS records_extracted,
  COALESCE(miss.n, 0) AS missing_ids
FROM keys k LEFT JOIN disc USING (run_id, channel_id) LEFT JOIN ext USING (run_id, channel_id)
LEFT JOIN miss USING (run_id, channel_id)"""

LISTING_VS_DETAILS_GAP_SQL = "WITH " + _PAGES + "," + _ITEMS + """,
l AS (SELECT DISTINCT run_id, video_id FROM listing),
r AS (SELECT DISTINCT run_id, video_id FROM records)
SELECT run_id, video_id, 'listed_only' AS side FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.run_id = l.run_id AND r.video_id IS NOT DISTINCT FROM l.video_id)
UNION ALL
SELECT run_id, video_id, 'returned_only' FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.run_id = r.run_id AND l.video_id IS NOT DISTINCT FROM r.video_id)"""

RESOLVE_UPLOADS_PLAYLISTS_SQL = """
WITH latest AS (
  SELECT channel_id, json_extract_string(response, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response DESC) AS rn
        FROM channel_responses) WHERE rn = 1)
SELECT i.channel_id, l.uploads AS uploads_playlist_id, CASE WHEN l.uploads IS NOT NULL THEN 'ok' ELSE 'not_found' END
  AS status
FROM (SELECT DISTINCT channel_id FROM channel_registry) i LEFT JOIN latest l USING (channel_id)"""

PARSE_SNAPSHOTS_SQL = "WITH " + _PARSED + """
SELECT video_id, channel_id, video_title, channel_title, video_description, published_at, view_count, like_count,
  comment_count, CASE WHEN json_exists(raw_payload, '$.topic_categories') THEN topic_categories END,
  snapshot_date, extracted_at, execution_date, ingested_at, source_file
FROM parsed"""

DEDUPE_LATEST_SQL = "WITH " + _PARSED + "," + _STAGED + """
SELECT video_id, channel_id, video_title, channel_title, video_description, published_at, view_count, like_count,
  comment_count, CASE WHEN json_exists(raw_payload, '$.topic_categories') THEN topic_categories END,
  snapshot_date, extracted_at, execution_date, ingested_at, source_file
FROM staged"""

PAYLOAD_FIELD_PROFILE_SQL = """
WITH pairs AS (
  SELECT k AS field, json_type(raw_payload, '$."' || k || '"') AS t
  FROM (SELECT raw_payload, unnest(list_distinct(json_keys(raw_payload))) AS k FROM raw_video_snapshots)),
typed AS (
  SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type FROM pairs),
counts AS (SELECT field, json_type, count(*) AS rows FROM typed GROUP BY 1, 2)
SELECT field, json_type, rows,
  (SELECT count(*) FROM raw_video_snapshots) - sum(rows) OVER (PARTITION BY field) AS absent_rows
FROM counts"""

QUALITY_GATE_SQL = _q("""
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'unique_performance_pk' AS test_name, (SELECT count(*) FROM (SELECT performance_pk FROM fact
    WHERE performance_pk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_performance_pk', (SELECT count(*) FROM fact WHERE performance_pk IS NULL)
  UNION ALL SELECT 'not_null_video_id', (SELECT count(*) FROM fact WHERE video_id IS NULL)
  UNION ALL SELECT 'not_null_channel_id', (SELECT count(*) FROM fact WHERE channel_id IS NULL)
  UNION ALL SELECT 'not_null_snapshot_date', (SELECT count(*) FROM fact WHERE snapshot_date IS NULL)
  UNION ALL SELECT 'relationships_video_id', (SELECT count(*) FROM fact f WHERE video_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_videos v WHERE v.video_id = f.video_id))
  UNION ALL SELECT 'relationships_channel_id', (SELECT count(*) FROM fact f WHERE channel_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_channels c WHERE c.channel_id = f.channel_id))
  UNION ALL SELECT 'assert_positive_views', (SELECT count(*) FROM fact WHERE cumulative_views < 0 OR daily_views < 0)
  UNION ALL SELECT 'assert_snapshot_date_not_future', (SELECT count(*) FROM fact
    WHERE snapshot_date > DATE '2026-08-30'))""")

_CHAIN_NAMES = ["parsed", "staged", "prev", "metrics", "fact", "dim_channels", "dim_videos"]


def _chain(prefix: str, where: str) -> str:
    """The parsed -> staged -> metrics -> fact chain over the raw rows matching ``where``,
    with every CTE name prefixed."""
    text = ",".join([_PARSED, _STAGED, _METRICS]).replace(
        "FROM raw_video_snapshots", f"FROM raw_video_snapshots WHERE {where}"
    )
    for name in _CHAIN_NAMES:
        text = text.replace(f"\n{name} AS (", f"\n{prefix}{name} AS (")
        text = text.replace(f"FROM {name}\n", f"FROM {prefix}{name}\n")
        text = text.replace(f"FROM {name})", f"FROM {prefix}{name})")
        text = text.replace(f"FROM {name} ", f"FROM {prefix}{name} ")
    return text


_FACT_COLUMNS = (
    "performance_pk, video_id, channel_id, snapshot_date, daily_views, daily_likes, daily_comments, "
    "cumulative_views, cumulative_likes, cumulative_comments, engagement_rate_pct"
)

FACT_DAILY_PERFORMANCE_WITH_CLOCK_SQL = _q(f"""
SELECT {_FACT_COLUMNS}, TIMESTAMPTZ '2026-08-30 06:00:00+00' AS updated_at FROM fact""")

_INCREMENTAL = "WITH " + _chain("t_", "ingested_at < TIMESTAMP '2026-08-01 00:00:00'") + "," + _chain(
    "a_", "TRUE") + f""",
cutoff AS (SELECT max(snapshot_date) - 2 AS d FROM t_fact),
source AS (SELECT {_FACT_COLUMNS}, TIMESTAMPTZ '2026-08-30 06:00:00+00' AS updated_at FROM a_fact
           WHERE (SELECT d FROM cutoff) IS NULL OR snapshot_date >= (SELECT d FROM cutoff)),
incremental AS (
  SELECT {_FACT_COLUMNS}, TIMESTAMPTZ '2026-08-30 05:00:00+00' AS updated_at FROM t_fact t
  WHERE (SELECT d FROM cutoff) IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM source s WHERE s.video_id IS NOT DISTINCT FROM t.video_id
      AND s.snapshot_date IS NOT DISTINCT FROM t.snapshot_date)
  UNION ALL SELECT * FROM source)"""

REFRESH_MARTS_INCREMENTAL_SQL = _INCREMENTAL + "\nSELECT * FROM incremental"

INCREMENTAL_VS_FULL_DRIFT_SQL = _INCREMENTAL + """
SELECT COALESCE(i.video_id, f.video_id) AS video_id, COALESCE(i.snapshot_date, f.snapshot_date) AS snapshot_date,
  CASE WHEN f.video_id IS NULL AND f.snapshot_date IS NULL AND f.performance_pk IS NULL THEN 'only_incremental'
       WHEN i.performance_pk IS NULL THEN 'only_full' ELSE 'different' END AS kind,
  i.daily_views AS incremental_daily_views, f.daily_views AS full_daily_views,
  i.cumulative_views AS incremental_cumulative_views, f.cumulative_views AS full_cumulative_views
FROM incremental i FULL OUTER JOIN a_fact f
  ON i.video_id IS NOT DISTINCT FROM f.video_id AND i.snapshot_date IS NOT DISTINCT FROM f.snapshot_date
WHERE i.performance_pk IS NULL OR f.performance_pk IS NULL
   OR i.channel_id IS DISTINCT FROM f.channel_id OR i.daily_views IS DISTINCT FROM f.daily_views
   OR i.daily_likes IS DISTINCT FROM f.daily_likes OR i.daily_comments IS DISTINCT FROM f.daily_comments
   OR i.cumulative_views IS DISTINCT FROM f.cumulative_views OR i.cumulative_likes IS DISTINCT FROM f.cumulative_likes
   OR i.cumulative_comments IS DISTINCT FROM f.cumulative_comments
   OR i.engagement_rate_pct IS DISTINCT FROM f.engagement_rate_pct"""

CHANNEL_MOMENTUM_SQL = _q("""
SELECT channel_id, snapshot_date,
  CAST(sum(daily_views) OVER (PARTITION BY channel_id ORDER BY snapshot_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS views_this_week,
  CAST(COALESCE(sum(daily_views) OVER (PARTITION BY channel_id ORDER BY snapshot_date
       RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0) AS BIGINT) AS views_prior_week,
  CASE WHEN COALESCE(sum(daily_views) OVER (PARTITION BY channel_id ORDER BY snapshot_date
       RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0) > 0
      AND snapshot_date - min(snapshot_date) OVER (PARTITION BY channel_id) >= 13
    THEN sum(daily_views) OVER (PARTITION BY channel_id ORDER BY snapshot_date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         / sum(daily_views) OVER (PARTITION BY channel_id ORDER BY snapshot_date
           RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) - 1 END AS growth
FROM (SELECT channel_id, snapshot_date, CAST(sum(daily_views) AS BIGINT) AS daily_views FROM metrics GROUP BY 1, 2)""")

DROP_INVALID_SNAPSHOTS_SQL = "WITH " + _PARSED + "," + _STAGED + """
SELECT video_id, channel_id, snapshot_date FROM staged
WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND snapshot_date IS NOT NULL"""

STREAMING_DEDUPE_SNAPSHOTS_SQL = "WITH " + _PARSED + "," + _STAGED + """
SELECT video_id, snapshot_date, view_count, like_count, comment_count, ingested_at FROM staged"""

STREAMING_HOURLY_LOADS_SQL = """
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(DISTINCT execution_date) AS dates
FROM raw_video_snapshots GROUP BY 1"""

STREAMING_LOAD_SESSIONS_SQL = """
WITH loads AS (SELECT DISTINCT ingested_at FROM raw_video_snapshots),
marked AS (SELECT ingested_at, CASE WHEN lag(ingested_at) OVER (ORDER BY ingested_at) IS NULL
             OR ingested_at >= lag(ingested_at) OVER (ORDER BY ingested_at) + INTERVAL 6 HOURS THEN 1 ELSE 0 END AS is_new
           FROM loads),
sessions AS (SELECT ingested_at, sum(is_new) OVER (ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT min(r.ingested_at) AS session_start, max(r.ingested_at) + INTERVAL 6 HOURS AS session_end,
  count(*) AS rows, count(DISTINCT r.source_file) AS files
FROM raw_video_snapshots r JOIN sessions USING (ingested_at) GROUP BY s"""

EXTRACT_AND_LAND_RUN_SQL = "WITH " + _PAGES + "," + _ITEMS + """,
latest_response AS (
  SELECT channel_id, json_extract_string(response, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response DESC) AS rn
        FROM channel_responses) WHERE rn = 1),
ok AS (SELECT DISTINCT r.channel_id, l.uploads FROM channel_registry r JOIN latest_response l USING (channel_id)
       WHERE l.uploads IS NOT NULL),
latest_run AS (SELECT run_id FROM playlist_pages ORDER BY run_date DESC, run_id DESC LIMIT 1)
SELECT video_id, channel_id, channel_title, title, description, published_at, view_count, like_count,
  comment_count, topic_categories, snapshot_date, extracted_at
FROM records r
WHERE r.run_id = (SELECT run_id FROM latest_run) AND r.batch_channel_id IN (SELECT channel_id FROM ok)
  AND EXISTS (SELECT 1 FROM listing l WHERE l.run_id = r.run_id AND l.video_id = r.video_id
              AND l.playlist_id IN (SELECT uploads FROM ok))"""

# Query name -> statement.
_LAUNCHES = """,
launches AS (
  SELECT l.video_id, l.channel_id, l.published_at, l.publish_date,
    CAST(COALESCE(sum(m.daily_views), 0) AS BIGINT) AS first_week, count(m.snapshot_date) AS observations
  FROM (SELECT *, CAST(published_at AS DATE) AS publish_date FROM dim_videos) l
  LEFT JOIN metrics m ON l.video_id IS NOT DISTINCT FROM m.video_id
    AND m.snapshot_date BETWEEN l.publish_date AND l.publish_date + 6
  WHERE l.publish_date >= (SELECT min(snapshot_date) FROM metrics)
  GROUP BY ALL)"""

VIDEO_RETENTION_CURVE_SQL = _BASE + _LAUNCHES + """,
tracked AS (SELECT * FROM metrics WHERE snapshot_date <= DATE '2026-08-30'),
weeks AS (
  SELECT l.*, w.week_no FROM launches l
  JOIN (SELECT video_id, max(snapshot_date) AS last_date FROM tracked GROUP BY 1) t
    ON t.video_id IS NOT DISTINCT FROM l.video_id
  JOIN (SELECT CAST(unnest(range(1, 20)) AS INTEGER) AS week_no) w ON t.last_date >= l.publish_date + 7 * w.week_no + 6
  WHERE first_week > 0),
gains AS (
  SELECT w.channel_id, w.week_no, w.first_week, COALESCE(sum(t.daily_views), 0) AS gain
  FROM weeks w LEFT JOIN tracked t ON t.video_id IS NOT DISTINCT FROM w.video_id
    AND t.snapshot_date BETWEEN w.publish_date + 7 * w.week_no AND w.publish_date + 7 * w.week_no + 6
  GROUP BY w.video_id, w.channel_id, w.week_no, w.first_week)
SELECT channel_id, week_no, count(*) AS videos, CAST(sum(first_week) AS BIGINT) AS first_week_views,
  CAST(sum(gain) AS BIGINT) AS week_views, sum(gain) / sum(first_week) AS retained_share,
  median(gain / first_week) AS median_video_share
FROM gains GROUP BY channel_id, week_no"""

PUBLISH_SLOT_PERFORMANCE_SQL = _BASE + _LAUNCHES + """,
usable AS (SELECT *, median(first_week) OVER (PARTITION BY channel_id) AS usual FROM launches
           WHERE publish_date <= DATE '2026-08-23' AND observations > 1)
SELECT isodow(published_at) AS weekday, hour(published_at) AS hour, count(*) AS videos,
  median(CAST(first_week AS DOUBLE)) AS median_first_week_views, median(first_week / usual) AS median_lift
FROM usable WHERE usual > 0 GROUP BY 1, 2"""

PURGE_REMOVED_VIDEOS_SQL = _BASE + "," + _PAGES + """,
last_listing AS (
  SELECT l.video_id, max({'d': p.run_date, 'r': l.run_id}).r AS run_id
  FROM listing l JOIN (SELECT run_id, max(run_date) AS run_date FROM playlist_pages GROUP BY 1) p USING (run_id)
  WHERE l.video_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM video_responses v WHERE v.run_id = l.run_id AND 'UU' || substr(v.channel_id, 3) = l.playlist_id)
  GROUP BY 1),
returned AS (
  SELECT DISTINCT run_id, unnest(json_extract_string(response, '$.items[*].id')) AS video_id FROM video_responses)
SELECT l.video_id, l.run_id, (SELECT count(*) FROM parsed p WHERE p.video_id = l.video_id) AS raw_rows_deleted,
  (SELECT count(*) FROM fact f WHERE f.video_id = l.video_id) AS fact_rows_deleted
FROM last_listing l ANTI JOIN returned r ON r.run_id = l.run_id AND r.video_id = l.video_id"""

# Each source_file's first load: its distinct payloads at its least ingested_at.
FIRST_LOADS = """
firsts AS (SELECT source_file, min(ingested_at) AS first_at FROM raw_video_snapshots GROUP BY 1),
first_loads AS (
  SELECT DISTINCT r.source_file, r.raw_payload, f.first_at
  FROM raw_video_snapshots r JOIN firsts f ON r.source_file = f.source_file AND r.ingested_at = f.first_at)"""

LOAD_NEW_FILES_ONCE_SQL = "WITH " + FIRST_LOADS + r"""
SELECT source_file, raw_payload,
  CAST(regexp_extract(source_file, '(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS execution_date,
  first_at AS first_ingested_at
FROM first_loads"""

BY_QUERY = {
    "load_new_files_once": LOAD_NEW_FILES_ONCE_SQL,
    "video_retention_curve": VIDEO_RETENTION_CURVE_SQL,
    "publish_slot_performance": PUBLISH_SLOT_PERFORMANCE_SQL,
    "purge_removed_videos": PURGE_REMOVED_VIDEOS_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "previous_observation": PREVIOUS_OBSERVATION_SQL,
    "engagement_rate": ENGAGEMENT_RATE_SQL,
    "performance_key": PERFORMANCE_KEY_SQL,
    "dim_channels": DIM_CHANNELS_SQL,
    "dim_videos": DIM_VIDEOS_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "star_join": STAR_JOIN_SQL,
    "top_videos_by_velocity": TOP_VIDEOS_BY_VELOCITY_SQL,
    "channel_engagement": CHANNEL_ENGAGEMENT_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
    "channel_daily_rollup": CHANNEL_DAILY_ROLLUP_SQL,
    "channel_weekly_rollup": CHANNEL_WEEKLY_ROLLUP_SQL,
    "top_videos_per_channel": TOP_VIDEOS_PER_CHANNEL_SQL,
    "rolling_7day_views": ROLLING_7DAY_VIEWS_SQL,
    "observation_gaps": OBSERVATION_GAPS_SQL,
    "counter_restatements": COUNTER_RESTATEMENTS_SQL,
    "video_lifetime_summary": VIDEO_LIFETIME_SUMMARY_SQL,
    "publish_age_curve": PUBLISH_AGE_CURVE_SQL,
    "view_milestones": VIEW_MILESTONES_SQL,
    "stale_videos": STALE_VIDEOS_SQL,
    "check_not_future": CHECK_NOT_FUTURE_SQL,
    "check_non_negative_views": CHECK_NON_NEGATIVE_VIEWS_SQL,
    "check_unique_key": CHECK_UNIQUE_KEY_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "snapshot_date_mismatch": SNAPSHOT_DATE_MISMATCH_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "landing_manifest": LANDING_MANIFEST_SQL,
    "duplicate_load_report": DUPLICATE_LOAD_REPORT_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "read_channel_registry": READ_CHANNEL_REGISTRY_SQL,
    "channel_title_history": CHANNEL_TITLE_HISTORY_SQL,
    "video_title_history": VIDEO_TITLE_HISTORY_SQL,
    "fact_with_title_as_of": FACT_WITH_TITLE_AS_OF_SQL,
    "channel_title_conflicts": CHANNEL_TITLE_CONFLICTS_SQL,
    "star_join_current_titles": STAR_JOIN_CURRENT_TITLES_SQL,
    "first_week_views": FIRST_WEEK_VIEWS_SQL,
    "engagement_rollup": ENGAGEMENT_ROLLUP_SQL,
    "topic_engagement": TOPIC_ENGAGEMENT_SQL,
    "channel_share_of_views": CHANNEL_SHARE_OF_VIEWS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "view_spike_anomalies": VIEW_SPIKE_ANOMALIES_SQL,
    "lookback_filter": LOOKBACK_FILTER_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "registry_coverage": REGISTRY_COVERAGE_SQL,
    "with_lineage": WITH_LINEAGE_SQL,
    "playlist_video_ids": PLAYLIST_VIDEO_IDS_SQL,
    "take_until_published_before": TAKE_UNTIL_PUBLISHED_BEFORE_SQL,
    "batch_video_ids": BATCH_VIDEO_IDS_SQL,
    "flatten_video_items": FLATTEN_VIDEO_ITEMS_SQL,
    "hydrate_videos": HYDRATE_VIDEOS_SQL,
    "extraction_summary": EXTRACTION_SUMMARY_SQL,
    "listing_vs_details_gap": LISTING_VS_DETAILS_GAP_SQL,
    "resolve_uploads_playlists": RESOLVE_UPLOADS_PLAYLISTS_SQL,
    "parse_snapshots": PARSE_SNAPSHOTS_SQL,
    "dedupe_latest": DEDUPE_LATEST_SQL,
    "payload_field_profile": PAYLOAD_FIELD_PROFILE_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "fact_daily_performance": FACT_DAILY_PERFORMANCE_WITH_CLOCK_SQL,
    "refresh_marts_full": FACT_DAILY_PERFORMANCE_WITH_CLOCK_SQL,
    "refresh_marts_incremental": REFRESH_MARTS_INCREMENTAL_SQL,
    "incremental_vs_full_drift": INCREMENTAL_VS_FULL_DRIFT_SQL,
    "channel_momentum": CHANNEL_MOMENTUM_SQL,
    "drop_invalid_snapshots": DROP_INVALID_SNAPSHOTS_SQL,
    "streaming_dedupe_snapshots": STREAMING_DEDUPE_SNAPSHOTS_SQL,
    "streaming_hourly_loads": STREAMING_HOURLY_LOADS_SQL,
    "streaming_load_sessions": STREAMING_LOAD_SESSIONS_SQL,
    "extract_and_land_run": EXTRACT_AND_LAND_RUN_SQL,
}
