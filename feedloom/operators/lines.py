"""Line-based search over text files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if


def count_lines(lines_df: DataFrame, word: str) -> DataFrame:
    """Count non-empty lines (``n_lines``) and lines containing the case-sensitive ``word`` (``n_matching``)."""
    line = col("line")
    return lines_df.agg(
        count_if(line != "").alias("n_lines"),
        count_if(line.contains(word)).alias("n_matching"),
    )
