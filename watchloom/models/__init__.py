"""Models built on the feature tables: related videos, recommendations, predictions and user segments."""
