"""orchard: DataFrame-in, DataFrame-out Spark jobs for time series, ratings, images and video.

The package is organised by role:

- ``orchard.sources``: table readers and writers with declared schemas.
- ``orchard.functions``: column expressions (parsing, labels, keyed random draws, array math).
- ``orchard.operators``: reusable DataFrame operators (positions, sliding windows, top-k,
  thresholds, image transforms, similarity search, model training jobs).
- ``orchard.plans``: the end-to-end jobs, each a function of ``(spark, base_dir)``.
- ``orchard.streaming``: Structured Streaming versions of the cleaning and scoring jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside UDFs, so Python workers that do not
    have the package on their path can still run them."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
