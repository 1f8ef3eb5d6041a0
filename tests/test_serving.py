"""Tests for feeds and persisted charts."""

from datetime import date

import numpy as np
import pytest
from tests.compare import rows
from tests.made_up import clip, june, like, make_event_log, segment, watch, write_inputs
from watchloom.features.sql import RELATION_INIT
from watchloom.serving import charts, queries

SIGNALS = ("regional", "overall", "quality", "similarity", "freshness")


def test_backfill_rerun_overwrites_only_requested_date(warehouse):
    def make_events(prefix):
        liked_id, other_id = f"{prefix}1", f"{prefix}2"
        return make_event_log(
            watch("u", liked_id, june(1), 10),
            watch("u", other_id, june(1)),
            like("u", liked_id, june(1)),
        )

    first_date = date(2024, 6, 2)
    second_date = date(2024, 6, 3)
    charts.backfill_history(warehouse, make_events("old"), first_date, second_date)
    charts.backfill_history(warehouse, make_events("new"), second_date, second_date)
    actual = rows(charts.history_table(warehouse).read(), "as_of_date", "video_id")
    assert actual == [
        (first_date, "old1"),
        (first_date, "old2"),
        (second_date, "new1"),
        (second_date, "new2"),
    ]
