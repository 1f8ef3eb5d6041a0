"""User engagement reports by segment, region, day, cohort and session."""
