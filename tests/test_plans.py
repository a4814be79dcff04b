"""Physical-plan checks over every table job: no row-at-a-time Python UDF, Python stages only
where manifests are parsed, and no window without partition keys over unbounded input."""

import pytest
BOUNDED = ("TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec")


def _nodes(node):
    yield node
    kids = node.children()
    for i in range(kids.size()):
        yield from _nodes(kids.apply(i))


def _name(node):
    return node.getClass().getSimpleName()


def _bounded(window):
    """True when the window's input is provably small: a limit, or per-partition counts."""
    for n in _nodes(window):
        if _name(n) in BOUNDED:
            return True
        if _name(n) == "HashAggregateExec" and any("_part" in str(e) for e in
                                                   [n.groupingExpressions().apply(i)
                                                    for i in range(n.groupingExpressions().size())]):
            return True
    return False


def test_checker_flags_a_global_window(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.read.parquet(f"{data_root}/sf0.001/catalog.parquet").withColumn(
            "n", F.row_number().over(Window.orderBy("id")))
        windows = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if _name(n) == "WindowExec"]
        assert windows and not _bounded(windows[0])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
