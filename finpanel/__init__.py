"""finpanel: company financial-statement analytics on Apache Spark.

Turns crawled statement lines, directory listings, fetched pages, news and dated
statements into a company-by-year panel, and from it computes ratios, Altman
Z-scores, rule-based risk ratings, leaderboards, report tables, segmentations and
company-type / health / fraud classifiers. Every operator takes and returns
DataFrames and covers all companies in one Spark job.
"""

__all__ = ["schema"]
