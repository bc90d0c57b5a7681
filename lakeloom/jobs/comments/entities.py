"""Entity settings for comment loads and their target tables."""

from __future__ import annotations

from dataclasses import replace

from lakeloom.settings import ColumnMapping, Entity, SortKey, Rule, Target

COMMENTS = Entity(
    "academy",
    "comments",
    "mysql",
    rules=(
        Rule("id_present", "not_empty", "id"),
        Rule("status_allowed", "allowed", "review_status", values=("0", "1", "2")),
        Rule("created_time", "type", "created_at", data_type="timestamp"),
    ),
    primary_keys=("id", "content_id"),
    target=Target("model", "comments"),
)

# Omit the load ID for consumers that need only the source columns.
COMMENTS_WITHOUT_LOAD_ID = replace(
    COMMENTS, target=replace(COMMENTS.target, keep_load_id=False)
)

# For a source that sends a full snapshot with each load.
RESENT_COMMENTS = replace(
    COMMENTS, target=replace(COMMENTS.target, latest_only=True, cleanup="true")
)

# Stricter validation rules for the data quality audit.
AUDITED_COMMENTS = Entity(
    "academy",
    "audited_comments",
    "mysql",
    rules=(
        Rule("id_present", "not_null", "id"),
        Rule("user_pattern", "pattern", "user_id", pattern=r"[0-9]+(\.0)?"),
        Rule(
            "likes_range",
            "range",
            "likes",
            pattern=r"[0-9]+(\.[0-9]+)?",
            low=0,
            high=1_000_000,
        ),
        Rule("status_allowed", "allowed", "review_status", values=("0", "1", "2")),
        Rule("id_unique", "unique", "id"),
        Rule("time_order", "sql", condition="updated_at >= created_at"),
    ),
)

STREAMED_COMMENTS = Entity(
    "academy",
    "streamed_comments",
    "mysql",
    rules=(Rule("id_present", "not_empty", "id"),),
)

MERGED_COMMENTS = Entity(
    "academy",
    "merged_comments",
    "mysql",
    primary_keys=("id",),
    merge_order=(
        SortKey("updated_at", data_type="timestamp"),
        SortKey("load_id"),
        SortKey("likes"),
        SortKey("review_status"),
        SortKey("comment_text"),
    ),
)

TYPED_COMMENTS = Entity(
    "academy",
    "typed_comments",
    "mysql",
    target=Target(
        "model",
        "typed_comments",
        mode="upsert",
        keys=("id",),
        columns="""
            id string, content_id int, user_id int, likes int, comment_text string,
            created_at timestamp_ntz, updated_at timestamp_ntz, is_pinned boolean, load_id string""",
        audit_user="etl",
    ),
)

MAPPED_COMMENTS = Entity(
    "academy",
    "mapped_comments",
    "mysql",
    target=Target(
        "mart",
        "comments",
        mapping=(
            ColumnMapping("like_count", "decimal(18,2)", source="likes"),
            ColumnMapping("comment_id", "bigint", source="id"),
            ColumnMapping("created_time", "timestamp", source="created_at"),
            ColumnMapping("body", "varchar(max)", source="comment_text", active="y"),
            ColumnMapping("open_id", "varchar(255)", source="open_id", active="N"),
            ColumnMapping("origin", "varchar(32)", derive="select academy"),
            ColumnMapping("body_length", "integer", derive="length(comment_text)"),
        ),
        cleanup="comment_id IS NULL",
    ),
)
