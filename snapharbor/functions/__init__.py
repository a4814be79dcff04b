"""Column expressions shared by the jobs. All are built from ``pyspark.sql.functions`` so they
stay inside whole-stage code generation; none is a Python UDF."""

from snapharbor.functions.ids import bigint_or_null, int_or_null, strip_ws

__all__ = ["bigint_or_null", "int_or_null", "strip_ws"]
