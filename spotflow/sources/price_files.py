"""The region price matrix as a CSV file: written with a header and read back.

The file has the header ``Location,Spot Price,On-Demand Price`` and one line per region
in listing order; an unknown price is an empty field. The matrix has one row per listed
region, so it is written by one task into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.functions.schemas import PRICE_TYPE

MATRIX_HEADER = ["Location", "Spot Price", "On-Demand Price"]


def write_price_matrix_csv(matrix: DataFrame, path: str) -> None:
    """Write ``region_pos, Location, spot_price, on_demand_price`` as one headed CSV file."""
    (matrix.repartition(1).sortWithinPartitions("region_pos")
     .select(F.col("Location").alias(MATRIX_HEADER[0]),
             F.col("spot_price").alias(MATRIX_HEADER[1]),
             F.col("on_demand_price").alias(MATRIX_HEADER[2]))
     .write.mode("errorifexists").option("header", "true").option("nullValue", "")
     .csv(path))


def read_price_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the matrix file back with 1-based data line numbers; empty prices are null.

    Line numbers come from the line's position in its file, so the file is read whole
    (it holds one short line per region) and split into numbered lines.
    """
    lines = (spark.read.text(path, wholetext=True)
             .select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("n", "line"))
             .where((F.col("n") > 0) & (F.col("line") != "")))
    fields = F.from_csv(F.col("line"), "loc string, spot string, od string")
    return lines.select(
        F.col("n").cast("int").alias("line_no"),
        fields.getField("loc").alias("Location"),
        F.nullif(fields.getField("spot"), F.lit("")).cast(PRICE_TYPE).alias("spot_price"),
        F.nullif(fields.getField("od"), F.lit("")).cast(PRICE_TYPE).alias("on_demand_price"))
