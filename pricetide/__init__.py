"""pricetide: daily retail price indices on Spark.

The package turns scraped price quotes into a clean quote layer, daily SKU,
category and market summaries, fixed-base sales-weighted indices, top movers
and daily reports, and turns fixed-basket master data plus dated price files
into a CPI-style basket index. Every operator is a plain DataFrame-to-DataFrame
function, so Catalyst plans the whole chain and pushes filters and column
pruning down to the scans.
"""

__version__ = "0.1.0"
