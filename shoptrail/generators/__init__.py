"""Synthetic load-test data at any scale. Values depend only on the seed and row, so any task can generate any row."""

from datetime import UTC, datetime

DEFAULT_SEED = 11
DEFAULT_START = datetime(2024, 1, 1, tzinfo=UTC)
