"""trendlens: content-trend analytics on Spark.

Turns stored search results and video/channel statistics into engagement
metrics, rankings, trending keywords, channel leaderboards, upload timelines,
rule-based recommendations and report-ready tables.  Every operator is a
``DataFrame -> DataFrame`` function that runs per run (niche, run_at), so one
job reports on many niches and days at once.
"""

__version__ = "0.1.0"
