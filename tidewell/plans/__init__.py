"""Whole jobs over a folder of Parquet tables.

Each public job takes ``(spark, data_dir)`` -- the folder holding the
input tables -- and returns the result DataFrame.  Jobs with side outputs
(quarantine, reports, written tables) put them in a fresh run folder under
the session's shared working root (see ``tidewell.session``).
"""
