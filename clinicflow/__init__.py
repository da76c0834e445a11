"""clinicflow: scheduling, capacity, attendance, authorization and messaging analytics for an eye hospital,
written as Spark DataFrame jobs over whole tables and streams.

Modules:
    sources    declared table schemas, readers, conformed snapshots and writers
    functions  shared column expressions (percentages, status tests, phone digits, calendars)
    operators  pure DataFrame -> DataFrame operators, grouped by domain
    plans      jobs that run several operators and write their results as tables
    streaming  Structured Streaming forms of the live feeds
"""

__all__ = ["params", "session"]
