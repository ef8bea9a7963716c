"""roomlens: audience analytics for live-video rooms on Apache Spark.

Chat, gift and room-counter feeds become typed DataFrames; every report is a
plain DataFrame transformation keyed by room and day (or month), so one plan
covers any number of rooms and days.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
