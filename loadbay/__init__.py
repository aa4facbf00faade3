"""Loadbay: ingest delimited files into clean, typed tables and report on them.

``functions``, ``operators`` and ``sources`` are the building blocks. ``plans`` contains batch
jobs, and ``streaming`` processes files as they arrive. ``quality``, ``analytics`` and ``models``
compute results from the data. The optional ``llm`` package prepares text corpora for training.
"""

__version__ = "0.1.0"
