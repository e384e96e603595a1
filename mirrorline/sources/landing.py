"""Land the source extracts once per run.

Each extract is read once with its declared schema and written to the run's folder as it
is.  Counts, the rows set aside and every later step of the run come from that written
copy, so all see the same moment of the source, however it changes meanwhile.

Only rows that share their key with another row, or have none, can be copies.  Keys are
counted alone, and whole rows, long notes included, are compared for those keys only.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.session import for_each_table
from mirrorline.sources.tables import read_declared, table_path
from mirrorline.spec import SOURCES


def land_sources(spark: SparkSession, folder: str, run_folder: str,
                 side_folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Land the three extracts; ``(counts, frames)``: counts per table, and the landed rows.

    Rows without a key, and the further copies of a repeated row, go to
    ``side_folder``: each once, with ``copies`` saying how many there were.
    """
    def stored(df: DataFrame, path: str) -> DataFrame:
        # A written table has a known size, by which Spark decides whether to broadcast it.
        df.write.parquet(path)
        return spark.read.parquet(path)

    def land(name: str) -> tuple[DataFrame, DataFrame]:
        schema = SOURCES[name]
        key = F.col(schema.fields[0].name)
        landed = stored(read_declared(spark, folder, name, schema), table_path(run_folder, name))
        shared = stored(landed.groupBy(key.alias("_key")).count().where("count > 1 or _key is null").select("_key"),
                        os.path.join(run_folder, "shared_keys", name))
        compared = stored(landed.join(shared, key.eqNullSafe(F.col("_key")), "left_semi")
                          .groupBy(*landed.columns).agg(F.count("*").alias("copies")), os.path.join(run_folder, "compared", name))
        extra = F.col("copies") - key.isNotNull().cast("int")
        aside = stored(compared.withColumn("copies", extra).where("copies > 0"), os.path.join(side_folder, name))
        alone = landed.join(shared, key.eqNullSafe(F.col("_key")), "left_anti")
        # Each side is a single row of totals.
        counts = (landed.agg(F.count("*").alias("rows_read")).join(aside.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_set_aside")))
                  .select(F.lit(name).alias("table_name"), "rows_read",
                          (F.col("rows_read") - F.col("rows_set_aside")).alias("rows_landed"), "rows_set_aside"))
        return counts, alone.unionByName(compared.where(key.isNotNull()).drop("copies"))

    counts, frames = zip(*for_each_table(spark, SOURCES, land))
    return reduce(DataFrame.unionByName, counts), dict(zip(SOURCES, frames))
