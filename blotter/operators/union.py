from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append any number of tables by column name, keeping duplicates; a
    column missing from one input is null in its rows.  A narrow operation:
    no shuffle, the output keeps the inputs' partitions."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
