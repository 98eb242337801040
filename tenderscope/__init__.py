"""Procurement-risk analytics on Spark.

The package cleans landed contract registers, classifies descriptions into
procurement categories and computes review signals: supplier concentration
(HHI), possible contract splitting, price escalation and supplier profiles.
Every job is a DataFrame transformation, so Spark plans, partitions and
shuffles the work.
"""

__all__ = ["config"]
