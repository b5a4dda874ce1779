"""Declared schemas.  Nothing in the library infers a schema from data."""

from __future__ import annotations

# One snapshot record as the extractor flattens it and lands it as JSON.
SNAPSHOT_RECORD = (
    "video_id string, channel_id string, channel_title string, title string, "
    "description string, published_at string, view_count bigint, like_count bigint, "
    "comment_count bigint, topic_categories array<string>, snapshot_date string, "
    "extracted_at string"
)

# Payload fields as text: numbers keep their digits, so counters are cast
# strictly afterwards and a fraction or a word fails the job.
PAYLOAD_AS_TEXT = (
    "video_id string, channel_id string, channel_title string, title string, "
    "description string, published_at string, view_count string, like_count string, "
    "comment_count string, topic_categories array<string>, snapshot_date string, "
    "extracted_at string"
)

RAW_TABLE = (
    "raw_payload string, execution_date date, ingested_at timestamp_ntz, source_file string"
)

STAGING_COLUMNS = [
    "video_id", "channel_id", "video_title", "channel_title", "video_description",
    "published_at", "view_count", "like_count", "comment_count", "topic_categories",
    "snapshot_date", "extracted_at", "execution_date", "ingested_at", "source_file",
]

METRICS_COLUMNS = [
    "video_id", "channel_id", "video_title", "channel_title", "published_at",
    "snapshot_date", "view_count", "like_count", "comment_count",
    "daily_views", "daily_likes", "daily_comments", "engagement_rate_pct",
]

FACT_COLUMNS = [
    "performance_pk", "video_id", "channel_id", "snapshot_date",
    "daily_views", "daily_likes", "daily_comments",
    "cumulative_views", "cumulative_likes", "cumulative_comments",
    "engagement_rate_pct", "updated_at",
]

STAGING_TABLE = (
    "video_id string, channel_id string, video_title string, channel_title string, "
    "video_description string, published_at timestamp_ntz, view_count bigint, like_count bigint, "
    "comment_count bigint, topic_categories array<string>, snapshot_date date, extracted_at timestamp, "
    "execution_date date, ingested_at timestamp_ntz, source_file string"
)

METRICS_TABLE = (
    "video_id string, channel_id string, video_title string, channel_title string, "
    "published_at timestamp_ntz, snapshot_date date, view_count bigint, like_count bigint, "
    "comment_count bigint, daily_views bigint, daily_likes bigint, daily_comments bigint, "
    "engagement_rate_pct decimal(29,4)"
)

FACT_TABLE = (
    "performance_pk string, video_id string, channel_id string, snapshot_date date, "
    "daily_views bigint, daily_likes bigint, daily_comments bigint, "
    "cumulative_views bigint, cumulative_likes bigint, cumulative_comments bigint, "
    "engagement_rate_pct decimal(29,4), updated_at timestamp"
)

DIM_CHANNELS_TABLE = (
    "channel_id string, channel_title string, first_video_published_at timestamp_ntz, "
    "latest_video_published_at timestamp_ntz, total_tracked_videos bigint, "
    "last_telemetry_date date"
)

DIM_VIDEOS_TABLE = (
    "video_id string, channel_id string, video_title string, published_at timestamp_ntz, "
    "metadata_last_updated_date date"
)

# Captured API responses, as far as the jobs read them.
CHANNEL_RESPONSE = (
    "items array<struct<id string, contentDetails struct<relatedPlaylists struct<uploads string>>>>"
)
PLAYLIST_PAGE = (
    "items array<struct<contentDetails struct<videoId string, videoPublishedAt string>>>, "
    "nextPageToken string"
)
VIDEO_RESPONSE = (
    "items array<struct<id string, snippet struct<publishedAt string, channelId string, "
    "title string, channelTitle string, description string>, statistics struct<viewCount "
    "string, likeCount string, commentCount string>, topicDetails struct<topicCategories "
    "array<string>>>>"
)

# The configured channel list, as a JSON document or as a table.
REGISTRY_DOCUMENT = "channels array<struct<channel_id string, name string, topic string>>"
REGISTRY_TABLE = "channel_id string, name string, topic string"
