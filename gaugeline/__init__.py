"""Convert raw sensor readings to standard observations, then deliver and analyse them with Spark."""

from gaugeline.settings import Settings
from gaugeline.sources.tables import Tables

__all__ = ["Settings", "Tables"]
