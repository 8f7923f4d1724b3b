"""Structured Streaming jobs."""

from roadlens.streaming.marts import (
    feed_stream,
    mart_target,
    start_daily_trend_stream,
    start_mart_streams,
)

__all__ = ["feed_stream", "mart_target", "start_daily_trend_stream", "start_mart_streams"]
