"""tillroll: retail customer analytics on Spark.

Cleans raw invoice lines, builds recency / frequency / monetary (RFM) features and
scores per customer, segments customers with k-means, estimates churn with
gradient-boosted trees and explains it feature by feature, and produces the KPI
tables, retention lists and CSV exports a retention team works from. Every step
is a DataFrame operator, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
