"""Distributed builder of regional text corpora from geo-tagged social media posts.

The package turns daily batch files of geo-tagged posts and the full text
records looked up for their ids into a cleaned, country-specific corpus plus a
per-batch count summary.  Every step is a plain function over Spark
``Column`` or ``DataFrame`` objects, so one logical plan covers all batches and
Catalyst decides how it runs.

Sub-packages:

* ``functions``  column expressions: text cleaning, location fields, flags
* ``operators``  DataFrame -> DataFrame steps: dedup, join, counts, profiles
* ``sources``    readers: tables, archives, JSON Lines, manifests, CSV checkpoints
* ``sinks``      per-batch writers that never overwrite finished batches
* ``plans``      the incremental corpus job and its restart logic
* ``streaming``  the same job over batch files that arrive as a stream
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
