"""Motor-racing data jobs on Apache Spark.

``functions`` contains column expressions, ``operators`` domain-agnostic DataFrame transformations,
``sources`` readers and writers, ``plans`` the batch jobs built on them and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
