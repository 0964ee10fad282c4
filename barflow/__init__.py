"""barflow: daily market bars to features, statistics and model samples on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators plus the batch and
streaming jobs built from them:

* ``sources``   read vendor prints, landed CSV lines, store notifications and
  extraction requests, and write landing files;
* ``functions`` column-level helpers (strict parsing, key mapping, calendar);
* ``operators`` per-series indicators, statistics and model-input preparation;
* ``plans``     the composed jobs, each a function of ``(spark, root)``;
* ``streaming`` the incremental versions of the landing and price jobs.
"""

__version__ = "0.1.0"
