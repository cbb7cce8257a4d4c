"""Lazy ``DataFrame -> DataFrame`` operators.

* ``loans`` - flags, loss, score and portfolio metrics.
* ``trips`` - trip filters, lookups, the shared pre-aggregate and rankings.
* ``quality`` - duplicate and data-quality reports.
* ``sketches`` - approximate quantiles.
* ``search`` - score cutoff, weight grid and monotone-band searches.
* ``models`` - Spark ML risk models.
"""
