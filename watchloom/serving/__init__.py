"""Serving layer for the feed service: rankings, per-user candidates, and video and user feature tables."""
