"""Ad hoc SQL reports over the catalog."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.schemas import Schema
from chartloom.sources.files import empty_frame


def run_query(
    spark: SparkSession, statement: str, params: Mapping[str, object], schema: Schema
) -> DataFrame:
    """Run a parameterized SQL statement and cast the result to ``schema``.

    ``params`` are bound to ``:name`` markers, never interpolated into the SQL. A report may be
    opened before the job that creates its table has run, so a missing table returns an empty
    DataFrame; all other errors are raised.
    """
    try:
        df = spark.sql(statement, args=dict(params))
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            return empty_frame(spark, schema)
        raise
    return df.select(*(F.col(name).cast(dtype) for name, dtype in schema.items()))
