"""Price and catalogue comparison of online retailers, built on Spark DataFrames.

The package loads crawled product listings of several retail portals, cleans and
de-duplicates them, aligns brand, gender and category names through shared
dictionaries, converts local prices to US dollars and aggregates them into a daily
pricing summary guarded by data-quality checks.  Reports on top of the summary answer
which portal is cheaper per brand and country, how catalogues compare, and how prices
move from day to day.

Layout:

* ``sources``    -- reading and writing tables, feeds, dictionaries and exports
* ``functions``  -- column expressions (price parsing, currency repair, text)
* ``operators``  -- DataFrame-to-DataFrame building blocks (facts, summary, reports)
* ``plans``      -- runnable jobs that read a source folder and return a DataFrame
* ``streaming``  -- Structured Streaming jobs over the raw feed
"""

from shelfprice.settings import PORTAL_A, PORTAL_B, PortalSpec

__all__ = ["PORTAL_A", "PORTAL_B", "PortalSpec"]
