"""Run ad hoc SQL over named DataFrames."""

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, statement: str, /, **views: DataFrame) -> DataFrame:
    """Run `statement` with each DataFrame registered as a temporary view named by its keyword.

    The views exist only while Spark resolves the statement. Any existing temporary view with the
    same name is restored afterwards.
    """
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in views
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in views:
            catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)
