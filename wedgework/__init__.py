"""Triangle and clustering analytics for large edge tables, built on PySpark."""

from wedgework.functions.wedges import Binning
from wedgework.operators.graph import Graph
from wedgework.storage.scratch import scratch_scope

__all__ = ["Binning", "Graph", "scratch_scope"]
