"""Customer analytics and segmentation for a travel-booking site, as Spark DataFrame jobs.

Subpackages:

- ``sources``: declared schemas and readers for the session, user, flight and hotel tables, and CSV I/O.
- ``functions``: column expressions (time arithmetic, session-end parsing, value helpers).
- ``operators``: DataFrame -> DataFrame operators (cohort extract, subsets, features, reports, personas).
- ``clustering``: scaling, PCA, k-means, Gaussian mixtures, Ward, DBSCAN and cluster scores.
- ``plans``: composed jobs that read sources, run operators and write results.
- ``streaming``: incremental versions of the session jobs on Structured Streaming.
"""

import sys as _sys

# Functions that run inside Spark tasks (pandas batch functions) are shipped with their code, so
# executors need no separate installation of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
