"""Declarative data quality checks: unique, not null and accepted values."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from sirenlake.schemas import BOOLEAN, LONG, STRING, schema

REPORT_SCHEMA = schema(
    model=STRING, column_name=STRING, check_name=STRING, failures=LONG, passed=BOOLEAN
)


@dataclass(frozen=True)
class Unique:
    """Counts one failure for each duplicated non-null value."""

    column: str
    name = "unique"

    def failures(self, df: DataFrame) -> Column:
        """Return the failure count as a scalar subquery.

        Spark runs it once for all models that pass the column through unchanged.
        """
        value_counts = df.groupBy(self.column).count()
        return value_counts.filter(col("count") > 1).agg(count(self.column)).scalar()


@dataclass(frozen=True)
class NotNull:
    """Counts one failure for each null."""

    column: str
    name = "not_null"


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure for each distinct non-null value outside the accepted values."""

    column: str
    values: Collection[str]
    name = "accepted_values"

    def stray(self) -> Column:
        """Return the row's value if it is not an accepted value, otherwise null."""
        return when(~col(self.column).isin(*self.values), col(self.column))


Check = Unique | NotNull | AcceptedValues


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one report row for each, including those that pass.

    All but the uniqueness checks share one scan, aggregated to a row per combination of invalid values.
    """
    invalid_values, null_counts, results = [], [], []
    for index, check in enumerate(checks):
        alias = f"found_{index}"
        match check:
            case Unique():
                failures = check.failures(df)
            case NotNull():
                null_counts.append(count_if(isnull(check.column)).alias(alias))
                failures = zeroifnull(F.sum(alias))
            case AcceptedValues():
                invalid_values.append(check.stray().alias(alias))
                failures = count_distinct(alias)
        labels = map(lit, (model, check.column, check.name))
        results.append(struct(*labels, failures.alias("failures")))
    grouped = df.groupBy(*invalid_values).agg(count("*"), *null_counts)
    totals = grouped.agg(count("*"), array(*results).alias("results"))
    report = totals.select(inline("results")).withColumn("passed", col("failures") == 0)
    return report.toDF(*REPORT_SCHEMA.names)


def positive_response(
    model: str, incidents: DataFrame, response_time: Column
) -> DataFrame:
    """Check that every non-null response time is positive and return a one-row report."""
    return incidents.agg(
        lit(model).alias("model"),
        count("*").alias("incidents"),
        count_if(response_time.isNull()).alias("unmeasured"),
        count_if(response_time <= 0).alias("failures"),
        count_if(response_time < 0).alias("negative_responses"),
        F.min(response_time).alias("least_response_min"),
    ).withColumn("passed", col("failures") == 0)
