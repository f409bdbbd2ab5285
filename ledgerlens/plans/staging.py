"""Stage bookkeeping for multi-step jobs that must be safe to rerun.

A stage writes its table, then leaves a marker file in a log folder next
to it. A rerun skips stages already recorded and redoes the others; since
every stage replaces its own output, a stage cut short by a failure is
simply written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without any data file
            raise
        return None


class StageLog:
    """Completed stages of one job folder, kept as empty marker files named 'stage=row_count'.

    Markers are written through the cluster file system by the driver,
    so logging a stage costs no Spark job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_stages"
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def done(self) -> dict[str, int]:
        folder = self._Path(self.path)
        if not self._fs.exists(folder):
            return {}
        stages = {}
        for status in self._fs.listStatus(folder):
            name, _, count = status.getPath().getName().rpartition("=")
            stages[name] = int(count)
        return stages

    def record(self, stage: str, row_count: int) -> None:
        self._fs.create(self._Path(f"{self.path}/{stage}={int(row_count)}"), True).close()


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), dynamic: bool = False) -> int:
    """Write `df` as Parquet, replacing earlier output, and return the rows written.

    With `dynamic`, only the partitions present in `df` are replaced. The
    row count is observed during the write, not by a second pass.
    """
    metrics = Observation("written")
    observed = df.observe(metrics, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(metrics.get.get("rows", 0))


class PeriodTable:
    """A table by (year, quarter) in which every load replaces whole periods, also by nothing.

    A load writes its rows, then the list of periods it covers, both under
    its own name. The load with the greatest name that covers a period holds
    all of it, so a period that lost its last row is empty, and a load cut
    short changes nothing until it is repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.rows, self.periods = spark, f"{path}/rows", f"{path}/periods"

    def next_load(self) -> str:
        """A name greater than those of all finished loads named this way."""
        known = read_or_none(self.spark, self.periods)
        last = None if known is None else known.agg(F.max("load")).first()[0]
        return f"load-{1 if last is None else int(last[5:]) + 1:09d}"

    def replace(self, rows: DataFrame, periods: DataFrame, load: str | None = None) -> None:
        """Make `rows` the whole content of `periods` (year, quarter)."""
        load = load or self.next_load()
        rows.write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{self.rows}/load={load}")
        listed = periods.select("year", "quarter").distinct().where("year is not null and quarter is not null")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.periods}/load={load}")

    def replace_in_order(self, rows: DataFrame, periods: DataFrame) -> None:
        """Several loads in one pass: like `replace` for every `load` that `rows` and `periods` name, in the order of their names."""
        for (load,) in periods.select("load").distinct().collect():
            if path_exists(self.spark, f"{self.rows}/load={load}"):  # rows of a load that was cut short
                rows.drop("load").limit(0).write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{self.rows}/load={load}")
        rows.write.mode("append").partitionBy("load", "year", "quarter").parquet(self.rows)
        write_table(periods.select("load", "year", "quarter").distinct().coalesce(1), self.periods, ("load",), dynamic=True)

    def read(self) -> DataFrame | None:
        """The rows that count; None if no load had any."""
        stored, periods = read_or_none(self.spark, self.rows), read_or_none(self.spark, self.periods)
        if stored is None or periods is None:
            return None
        newest = periods.groupBy("year", "quarter").agg(F.max(F.col("load").cast("string")).alias("newest"))
        return stored.join(newest, ["year", "quarter"]).where(F.col("load").cast("string") == F.col("newest")).drop("load", "newest")
