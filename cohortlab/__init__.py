"""PySpark cohort and experiment analytics for a ride marketplace.

``functions``  column expressions: dates, dayparts, JSON payloads, arithmetic, labels.
``operators``  general-purpose DataFrame transformations that handle data skew.
``sources``    warehouse tables, and the files and tables that jobs write.
``plans``      batch jobs: feature mart, experiment design and readout, subscriptions, support.
``streaming``  streaming jobs that keep tables up to date.
"""

__version__ = "0.1.0"
