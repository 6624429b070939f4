"""Projections, filters, route tagging, side outputs and unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import long_text, split_fields


def speed_pairs(cars: DataFrame) -> DataFrame:
    """(car_id, speed as decimal text)."""
    return cars.select("car_id", long_text(F.col("speed")).alias("speed"))


def tag_routes(df: DataFrame, condition: Column, when_true: str, when_false: str,
               name: str = "route") -> DataFrame:
    """Add a route name column: ``when_true`` where condition holds, else ``when_false``.

    A null condition takes the ``when_false`` route.
    """
    return df.withColumn(name, F.when(F.coalesce(condition, F.lit(False)), F.lit(when_true))
                         .otherwise(F.lit(when_false)))


def select_routes(tagged: DataFrame, routes: list[str] | tuple[str, ...], name: str = "route") -> DataFrame:
    """Keep rows of the selected routes."""
    return tagged.where(F.col(name).isin(list(routes)))


def split_by_speed(cars: DataFrame, limit: int = 60, routes=("high", "low")) -> DataFrame:
    """``high`` when speed > limit, else ``low``; then keep the selected routes."""
    return select_routes(tag_routes(cars, F.col("speed") > limit, "high", "low"), routes)


def side_output(readings: DataFrame, limit: float = 30.0, main: str = "main",
                side: str = "lowTemp") -> DataFrame:
    """Tag readings above ``limit`` as the main output, all others (nulls too) as the side output."""
    return tag_routes(readings, F.col("temperature") > limit, main, side, name="output")


def write_routes(tagged: DataFrame, path: str, route_col: str = "output",
                 fmt: str = "parquet", mode: str = "append") -> None:
    """Write every route from one pass over the input: one folder per route value."""
    tagged.write.mode(mode).partitionBy(route_col).format(fmt).save(path)


def speed_union(cars: DataFrame, limit: int = 50) -> DataFrame:
    """Bag union of the low branch, the high branch, and both selected together.

    Every record is in exactly one of low (speed <= limit, or null) and high,
    and once more in the combined selection, so it appears exactly twice.
    Computed in one pass over the input: each record is emitted for its own
    branch and for the combined one, instead of scanning the source once per
    branch.
    """
    branch = F.when(F.coalesce(F.col("speed") > limit, F.lit(False)), F.lit("high")).otherwise(F.lit("low"))
    pairs = cars.select("car_id", long_text(F.col("speed")).alias("speed"), branch.alias("_branch"))
    copies = F.explode(F.array(F.col("_branch"), F.lit("both")))
    return pairs.select("car_id", "speed", copies.alias("_copy")).drop("_copy")


def connect(left: DataFrame, right: DataFrame, left_cols: list, right_cols: list) -> DataFrame:
    """Merge two differently shaped inputs into one stream.

    ``left_cols`` and ``right_cols`` are Column lists projecting each side to
    the same named columns; the results are unioned by name.
    """
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def connect_status(cars: DataFrame, limit: int = 50, warning: str = "high speed warning",
                   normal: str = "normal") -> DataFrame:
    """(car_id, speed, status): ``warning`` above ``limit``, ``normal`` otherwise (the limit itself included).

    Both branches come from one input here, so the merge is a single pass
    choosing the status per row; ``connect`` merges genuinely separate inputs.
    """
    high = F.coalesce(F.col("speed") > limit, F.lit(False))
    return cars.select("car_id", "speed", F.when(high, F.lit(warning)).otherwise(F.lit(normal)).alias("status"))


def select_sensor(readings: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """(id, temperature) of one sensor, matched exactly."""
    return readings.where(F.col("id") == sensor).select("id", "temperature")


SELECT_SENSOR_SQL = "SELECT id, temperature FROM {view} WHERE id = '{sensor}'"


def select_sensor_sql(spark, view: str, sensor: str = "sensor_1") -> DataFrame:
    return spark.sql(SELECT_SENSOR_SQL.format(view=view, sensor=sensor.replace("'", "''")))


def renamed_view(readings: DataFrame, view: str) -> DataFrame:
    """Register readings as ``view`` with columns (id string, ts bigint, temp double)."""
    table = readings.select(F.col("id").cast("string").alias("id"), F.col("ts").cast("bigint").alias("ts"),
                            F.col("temperature").cast("double").alias("temp"))
    table.createOrReplaceTempView(view)
    return table


def schema_text(df: DataFrame) -> str:
    """The declared schema as a tree (what ``printSchema`` shows)."""
    return df._jdf.schema().treeString()


def labelled_lines(df: DataFrame, label: str, sep: str = ",") -> DataFrame:
    """Render each row as ``label> v1,v2,...`` (nulls as ``null``)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat(F.lit(f"{label}> "), F.concat_ws(sep, *parts)).alias("line"))


def print_rows(lines: DataFrame, column: str = "line") -> None:
    """Print each row to the standard output of the worker that holds it."""
    def _print(rows):
        for row in rows:
            print(row[column])

    lines.foreachPartition(_print)
