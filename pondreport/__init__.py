"""pondreport: Spark jobs behind an aquaculture supplier's probiotic sales report.

The report answers one question: for every farm that still has a pond in
culture, how much of each probiotic item did its customer buy between two
dates, zone by zone?  The package cleans the three sheet exports (the pond
observation log, the sales lines and the customer list), derives each pond's
harvest status from its history, finds the running farms, and builds the
zone report, its CSV export and a set of data-quality, history and streaming
jobs around it.  Every step is a DataFrame -> DataFrame function made of
built-in Spark expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
