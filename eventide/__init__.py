"""eventide: a Spark warehouse for hourly archives of public code-hosting events.

It loads hour files of JSON events idempotently into raw, fact and per-type detail
tables with a load log, and answers activity and data-quality questions over them.
"""

__version__ = "0.1.0"
