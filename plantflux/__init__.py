"""plantflux: sensor time series of solar, wind and battery plants on Spark.

The library turns channel-list workbooks into tag tables, checks them against a
historian tag catalog, computes time-weighted and event-weighted interval
statistics, as-of lookups, interpolation and gap filling from raw readings, and
exports the results incrementally as wide CSV files with checkpoints and
backfill, in batch or as a stream.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst plans, prunes and pushes down the whole job.
"""

from plantflux.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
