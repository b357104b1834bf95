"""Declared schemas of the portal's tables, as mappings from column name to Spark type."""

from collections.abc import Mapping

ARTICLES = {
    "page": "string",
    "url": "string",
    "issued": "string",
    "modified": "string",
    "title": "string",
    "body": "string",
    "caption": "string",
}

READER_HISTORIES = {
    "user_id": "string",
    "user_type": "string",
    "history_size": "bigint",
    "history": "string",
    "timestamp_history": "string",
    "number_of_clicks_history": "string",
    "time_on_page_history": "string",
    "scroll_percentage_history": "string",
    "page_visits_count_history": "string",
    "timestamp_history_new": "string",
}

# One entry of a packed history.
READS = {
    "user_id": "string",
    "user_type": "string",
    "pos": "bigint",
    "page": "string",
    "read_at": "timestamp",
    "number_of_clicks": "double",
    "time_on_page": "double",
    "scroll_percentage": "double",
    "page_visits_count": "double",
}

INTERACTIONS = {
    **READS,
    "issued": "timestamp",
    "section": "string",
    "section_group": "string",
}

# Columns added by article enrichment.
ENRICHMENT = {
    "section": "string",
    "section_group": "string",
    "keywords": "array<string>",
}

# Tables that jobs derive from the source tables below and may store alongside them.
DERIVED_TABLES = {
    "interactions": INTERACTIONS,
    "enriched_articles": {**ARTICLES, **ENRICHMENT},
}

TABLES = {
    "articles": ARTICLES,
    "reader_histories": READER_HISTORIES,
    "validation_readers": {
        "user_id": "string",
        "user_type": "string",
        "history": "string",
        "timestamp_history": "string",
    },
    "read_events": {
        "event_id": "bigint",
        "user_id": "string",
        "user_type": "string",
        "page": "string",
        "read_at": "timestamp",
        "received_at": "timestamp",
        "number_of_clicks": "int",
        "time_on_page": "int",
        "scroll_percentage": "double",
        "page_visits_count": "int",
    },
    "article_updates": {"update_id": "bigint", "received_at": "timestamp", **ARTICLES},
    "feed_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "endpoint": "string",
        "user_id": "string",
        "page": "string",
        "top_n": "int",
    },
    "section_aliases": {"slug": "string", "state_code": "string"},
    "section_groups": {
        "match_order": "bigint",
        "taxonomy": "string",
        "section": "string",
        "section_group": "string",
    },
    "stop_words": {"word": "string"},
}

# Maps column names to their header names in the CSV exports.
CSV_HEADERS = {
    "user_id": "userId",
    "user_type": "userType",
    "history_size": "historySize",
    "timestamp_history": "timestampHistory",
    "number_of_clicks_history": "numberOfClicksHistory",
    "time_on_page_history": "timeOnPageHistory",
    "scroll_percentage_history": "scrollPercentageHistory",
    "page_visits_count_history": "pageVisitsCountHistory",
    "timestamp_history_new": "timestampHistory_new",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
