"""mallflow: location-triggered product recommendations on Spark.

Positions of people arrive as keyed messages ("<customerId>,<x>,<y>" with the
client's reading time as key). Positions strictly inside the mall's circular
geofence are joined to customer profiles, each match gets one of six product
categories from gender, age and estimated spend, and the result is published as
keyed JSON messages. The same DataFrame transforms serve batch jobs, SQL and
Structured Streaming; around them sit reports, profile-change replay, data
quality checks and stateful streaming jobs.

Layout:
    functions/  Column expressions (number and time parsing, the category rule)
    sources/    readers and writers for tables, CSV exports and message streams
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole queries over a folder of tables
    streaming/  Structured Streaming jobs
"""

__all__ = ["session"]
