"""DataFrame transformations.

Three schemas are used throughout:

* *trips*: ``started_at``, the four ``start_*`` station columns and ``source_file``.
* *series*: ``datetime, hourly_count``, one row per hour that has trips. It has at most 8,784
  rows per year regardless of trip volume; a station series has the same bound per station.
* *weeks*: one row per station, with a ``week`` array of ride counts for the 168 hours of the week.
"""
