"""Rows to delete and to insert, so that a delivered report equals the present one."""

from collections import Counter

from pyspark.sql import functions as F

from sitepulse.corrections import row_differences

REPORT = "day string, name string, rate double"


def differences(spark, held, wanted):
    sides = [
        spark.createDataFrame(rows, REPORT).withColumns({"held": F.lit(is_held), "wanted": F.lit(1 - is_held)})
        for rows, is_held in ((held, 1), (wanted, 0))
    ]
    return sides[0].unionByName(sides[1])


def test_repeats_nulls_and_nearly_equal_numbers(spark):
    held = [("1", "a", 0.5), ("1", "a", 0.5), ("1", "b", 1.0), ("1", "b", 5.0), ("1", None, None), ("2", "c", 0.0)]
    wanted = [("1", "a", 0.5), ("1", "b", 5.0 + 1e-12), ("1", None, None), ("2", "c", 0.0), ("2", "c", 0.25), ("2", "c", None)]
    found = {tuple(r) for r in row_differences(differences(spark, held, wanted)).collect()}
    assert found == {("1", "a", 0.5, 1, 0), ("1", "b", 1.0, 1, 0), ("2", "c", 0.25, 0, 1), ("2", "c", None, 0, 1)}


def test_tables_without_doubles_compare_whole_rows(spark):
    held, wanted = [("1", "a", 1.0)] * 3 + [("1", None, 1.0)], [("1", "a", 1.0), ("1", "b", 1.0), ("1", "b", 1.0), ("1", None, 1.0)]
    found = row_differences(differences(spark, held, wanted).drop("rate")).collect()
    assert Counter(map(tuple, found)) == {("1", "a", 2, 0): 1, ("1", "b", 0, 2): 1}
