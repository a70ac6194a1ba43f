"""Passenger-mix reporting for cab trips on Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, and
``sources`` all readers and writers. The jobs built on them are in ``plans`` (batch),
``streaming`` and ``models``.
"""

__version__ = "0.1.0"
