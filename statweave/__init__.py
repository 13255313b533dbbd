"""statweave: landed official-statistics documents turned into time series with Spark.

Sources decode workbooks, HTML pages and SDMX messages into rows; functions
parse localized dates and numbers; operators and plans reshape, decode and
publish the indicator and observation tables. See README.md.
"""

__version__ = "0.1.0"
