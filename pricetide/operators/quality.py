"""Declarative data quality tests for columns, and validation of typed batches before they are appended."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.models import ACTIVE, OUT_OF_SALE
from pricetide.schemas import REQUIRED_COLUMNS


class ColumnTest(NamedTuple):
    """A named column test. A row fails when `fails` is true, so nulls pass unless explicitly checked for."""

    name: str
    fails: Callable[[Column], Column]


NOT_NULL = ColumnTest("not_null", lambda value: value.isNull())
POSITIVE = ColumnTest("positive", lambda value: value <= 0)


def accepted_values(*values: object) -> ColumnTest:
    """Build a test that a column contains only the given values."""
    return ColumnTest("accepted_values", lambda value: ~value.isin(*values))


TableTests = Mapping[str, Sequence[ColumnTest]]

DECLARED_TESTS: Mapping[str, TableTests] = {
    "raw_products": {
        "id": [NOT_NULL],
        "title": [NOT_NULL],
        "price": [NOT_NULL, POSITIVE],
        "loaded_at": [NOT_NULL],
    },
    "product_status": {
        "product_id": [NOT_NULL],
        "title": [NOT_NULL],
        "product_status": [NOT_NULL, accepted_values(ACTIVE, OUT_OF_SALE)],
    },
}


class BatchValidationError(ValueError):
    """Raised when a batch has duplicate ids or nulls in required columns. No rows are written."""


def _build_test_cases(tests: TableTests) -> list[tuple[str, str, Column]]:
    return [
        (column, test.name, test.fails(F.col(column)))
        for column, rules in tests.items()
        for test in rules
    ]


def evaluate(
    relations: Mapping[str, DataFrame],
    tests_by_relation: Mapping[str, TableTests] = DECLARED_TESTS,
) -> DataFrame:
    """Run the declared tests in a single pass per relation and return one pass/fail result row per test."""
    reports = (
        _evaluate_relation(name, relations[name], tests)
        for name, tests in tests_by_relation.items()
    )
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("failures") == 0
    )


def _evaluate_relation(relation: str, df: DataFrame, tests: TableTests) -> DataFrame:
    results = (
        F.struct(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.lit(test_name).alias("test_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(fails).alias("failures"),
        )
        for column, test_name, fails in _build_test_cases(tests)
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def find_failing_rows(df: DataFrame, tests: TableTests) -> DataFrame:
    """Return each failing row once per failed test, with a `test_name` such as `positive_price`."""
    cases = _build_test_cases(tests)
    failed_tests = F.array(
        *(F.when(fails, f"{test_name}_{column}") for column, test_name, fails in cases)
    )
    failing_df = df.filter(reduce(or_, (fails for _, _, fails in cases)))
    return failing_df.select(F.explode(failed_tests).alias("test_name"), "*").filter(
        F.col("test_name").isNotNull()
    )


def validate_batch(batch: DataFrame) -> None:
    """Raise `BatchValidationError` if the batch has duplicate ids or nulls in required columns."""
    missing_required = reduce(or_, (F.col(name).isNull() for name in REQUIRED_COLUMNS))
    n_duplicate_ids, n_incomplete_rows = (
        batch.groupBy("id")
        .agg(
            F.count("id").alias("copies"),
            F.count_if(missing_required).alias("incomplete"),
        )
        .agg(F.count_if(F.col("copies") > 1), F.sum("incomplete"))
        .first()
    )
    if n_duplicate_ids or n_incomplete_rows:
        raise BatchValidationError(
            f"{n_duplicate_ids} ids are repeated and {n_incomplete_rows} rows lack one of {', '.join(REQUIRED_COLUMNS)}"
        )
