"""Spark jobs for studying a video site's recommendations and the users who share its videos."""

from recgraph.config import Period, Study
from recgraph.session import build_session
from recgraph.sources.readers import Sources
from recgraph.sources.tables import open_table

__all__ = ["Period", "Sources", "Study", "build_session", "open_table"]
