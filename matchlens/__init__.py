"""matchlens: Spark-native feature, model and streaming jobs for two-team match logs.

The package turns raw match tables (games, players, per-minute timelines, team
fights, objective events, hero dimensions and stored hero web pages) into
per-match features at any observation horizon, and scores outcome classifiers
on them with Spark MLlib.

Layout:

* ``sources``   -- declared schemas, readers that drop repeated rows, the
                   validating loader and CSV scan / sink helpers.
* ``functions`` -- column expressions (name cleaning, slugs, HTML extraction).
* ``operators`` -- pure ``DataFrame -> DataFrame`` transformations keyed by
                   ``match_id``.
* ``plans``     -- runnable jobs taking ``(spark, data_dir)``: reports, feature
                   sets, model experiments and stored tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
