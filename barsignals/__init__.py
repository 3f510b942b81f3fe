"""A Spark stock screener that turns raw price bars into persisted daily signals and ranked picks."""

from barsignals.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
