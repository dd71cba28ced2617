"""clickstrata: group web visitors by the site sections they visit, on Spark.

The library turns tab-separated access logs into per-host hit counts per site
section, clusters hosts with reproducible Lloyd k-means, and reports popular
sections and the size and interests of each cluster.  Every step is a
DataFrame transformation or a Spark job; see README.md for the job list.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
