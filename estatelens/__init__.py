"""estatelens: housing-market analytics and price modelling on Apache Spark.

The package profiles district-level housing tables, derives model features,
segments the market by price, income and location, ranks what drives prices,
trains and evaluates linear and random-forest price models, scores typed
requests in batches or as a stream, and keeps a per-user prediction history
that exports to CSV, JSON and text.

Layout:

* ``sources``   -- table readers (explicit schemas bound by name), legacy JSON
                   log import and the writers for every sink.
* ``functions`` -- column expressions: finite-value guards, safe ratios,
                   decimal-text parsing, number and currency formatting.
* ``operators`` -- DataFrame -> DataFrame building blocks (features,
                   quantiles, profiles, segments, correlation, encoding,
                   evaluation, request validation, history, exports).
* ``plans``     -- end-to-end jobs that read tables from a data folder and
                   compose the operators (reports, training, scoring).
* ``streaming`` -- the restart-safe scoring stream.
"""

__version__ = "0.1.0"
