"""Subscription churn, revenue and service analytics for a home-alarm business, on Spark.

Subpackages: ``sources`` (schemas, readers, writers), ``functions`` (shared column
expressions and ordering), ``operators`` (business rules), ``plans`` (views,
reports, analyses, audits, models, sketches and write jobs) and ``streaming``
(Structured Streaming jobs). ``vigilant.runs`` has one ready-to-run function per
job taking a session and the folder of raw tables.
"""

__version__ = "0.1.0"
