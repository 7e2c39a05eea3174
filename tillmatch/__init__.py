"""tillmatch: map free-text point-of-sale product names to a SKU catalog on Spark.

The package cleans both sides, tags a likely brand, finds each distinct name's
best catalog entry by three scorers (edit distance, fuzzy ratio, compact-key
similarity) and settles every sales line on one SKU or ``Others`` with a rule
cascade.  Everything is a ``DataFrame -> DataFrame`` step so that a whole run is
one lazy plan that Spark can optimize and distribute.

Subpackages:

``functions``  column expressions: text normalization, token tests, scores
``operators``  reusable DataFrame operators: pairing, top-1, skew-safe joins
``sources``    readers and writers: tables, stage files, JSON, workbooks
``plans``      the jobs: prepare, match, resolve, audits and reports
``streaming``  Structured Streaming versions of the resolve job
"""

from tillmatch.config import MatchConfig, DEFAULT_CONFIG

__all__ = ["MatchConfig", "DEFAULT_CONFIG"]
