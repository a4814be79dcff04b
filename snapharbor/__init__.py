"""snapharbor: Spark jobs for harvesting, reconciling and archiving a catalogue of openly licensed photos.

Every job is a plain ``DataFrame -> DataFrame`` function (see ``operators``, ``sources``,
``plans`` and ``streaming``) plus a thin ``*_job(spark, tables_dir, ...)`` wrapper that reads
the stored Parquet tables from a folder and applies it.
"""

__version__ = "0.1.0"
