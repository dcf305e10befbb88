"""citypulse: daily mobility series, their year-over-year comparison and their
relation to an outside indicator (a daily case count), built as Spark jobs.

The package turns raw event tables (taxi and for-hire trips, flights) and
cumulative device counters (turnstiles) into one row per day, joins the current
year to the indicator, and derives comparison, profile, audit and statistics
tables from those series.  Every function is lazy and returns a DataFrame unless
its job is to write output.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
