"""DataFrame operators of the application, grouped by subject.

* ``catalog``: catalog lines, genres, release years, title lookup, posters.
* ``reports``: totals, rating distribution and statistics, best-rated titles,
  ratings by year, and the one-pass summaries behind the report job.
* ``activity``: most-rated movies, rating volume per genre and per month.
* ``profiling``: column kinds, exact and approximate quantiles, summaries,
  correlations, histograms, box plots, value counts, samples and series.
* ``cleaning``: complete rows, the current rating per pair, id sets, the split.
* ``recommend``: fixed-factor and ALS scoring, RMSE, top-n unrated movies.
* ``serving``: packing and decoding store records, page views, stale keys.
* ``submissions``: rating-form posts checked and turned into events.
* ``joins`` and ``ordering``: size-checked dimension joins, and global or
  per-group positions without single-task windows.
"""
