"""ratinglens: movie-rating analytics and recommendations on Spark.

The package is a set of DataFrame functions:

* ``sources``: readers and writers of the catalog, ratings, rating log,
  recommendation store and report documents;
* ``functions``: column expressions (release year, genre pieces, the event
  codec, split hash, store keys);
* ``operators``: catalog, report, profiling, cleaning, recommendation,
  serving and submission operators;
* ``streaming``: ingestion of the rating topic and stateful live views;
* ``plans``: named queries over a data folder and the end-to-end jobs.
"""

__version__ = "0.1.0"

from ratinglens.plans import queries
from ratinglens.session import build_session

__all__ = ["build_session", "queries", "__version__"]
