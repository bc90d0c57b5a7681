"""URL helpers for classifying source feeds and building call recording file names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import empty_to_null


def strip_query_string(url: Column) -> Column:
    return F.substring_index(url, "?", 1)


def classify_feed(url: Column, feed_types: Mapping[str, str]) -> Column:
    """Return the feed type for the first keyword in ``feed_types`` that the URL contains, or null."""
    return F.coalesce(
        *(
            F.when(url.contains(keyword), feed_type)
            for keyword, feed_type in feed_types.items()
        )
    )


def build_recording_name(
    prefix: Column, start_time: Column, agent: Column, number: Column, url: Column
) -> Column:
    """Build ``prefix`` + ``yyyyMMdd-HHmmss-agent-number.ext`` from a ``start_time`` string.

    Return null if any input is null or the URL is empty.
    """
    timestamp = F.translate(start_time, " -:", "-")
    extension = F.substring_index(strip_query_string(empty_to_null(url)), ".", -1)
    return F.concat(
        prefix, timestamp, F.lit("-"), agent, F.lit("-"), number, F.lit("."), extension
    )
