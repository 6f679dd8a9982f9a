"""Loads the sales, store and promotion files in their original CSV layout.

The files arrive as tables of lines.  Readable lines become typed tables, the
others are set aside with their numbers and texts.  The typed tables are then
compared with the Parquet extracts of the same data, so that a team can see what
still differs before it retires the files.

Written under ``out_dir``, each as a new snapshot: ``sales``, ``stores``,
``promotions``, ``set_aside`` (``file, line_no, line``), and for each of the three
tables ``<name>_differences``: the rows that the files and the extract don't have
equally often, with ``csv_rows`` and ``extract_rows``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.promotions import typed_promotions
from storecast.operators.sales import accepted_sales, current_store_records
from storecast.operators.tables import write_and_read_snapshot, write_snapshot
from storecast.plans import inputs
from storecast.session import scratch_path, sized_partitions
from storecast.sources import read_pos_sales, read_table
from storecast.sources.csv import PROMOTION_CSV_COLUMNS, SALES_CSV_COLUMNS, STORE_CSV_COLUMNS, typed_lines

FILES = {"sales": ("sales_csv", SALES_CSV_COLUMNS), "stores": ("store_csv", STORE_CSV_COLUMNS),
         "promotions": ("promotions_csv", PROMOTION_CSV_COLUMNS)}


def row_differences(files: DataFrame, extract: DataFrame, n_rows: int) -> DataFrame:
    """Rows that two tables of the same columns don't have equally often, nulls being equal.

    Both are counted in one aggregation, so neither is joined or sorted.  Most rows
    differ from each other, so they are dealt out first, into partitions sized for the
    ``n_rows`` rows that both have at most.
    """
    sides = files.withColumn("_csv", F.lit(1)).unionByName(extract.withColumn("_csv", F.lit(0)))
    dealt = sides.repartition(sized_partitions(files.sparkSession, n_rows), *files.columns)
    return dealt.groupBy(*files.columns).agg(
        F.sum("_csv").alias("csv_rows"), F.sum(1 - F.col("_csv")).alias("extract_rows")).where("csv_rows != extract_rows")


def latest_store_lines(stores: DataFrame) -> DataFrame:
    """One row per store: its last line, names as written."""
    return stores.groupBy("store_key").agg(F.max_by(F.struct("store_name"), "line_no").alias("last")).select(
        "store_key", "last.store_name")


def import_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Load the three files, write all tables and return the typed ones."""
    lines = {name: typed_lines(read_table(spark, data_dir, table), columns) for name, (table, columns) in FILES.items()}
    unread = [df.where("not readable").select(F.lit(name).alias("file"), "line_no", "line") for name, df in lines.items()]
    write_snapshot(spark, reduce(DataFrame.union, unread), f"{out_dir}/set_aside")

    typed = {name: df.where("readable").drop("line", "readable") for name, df in lines.items()}
    typed["stores"] = latest_store_lines(typed["stores"].where("store_key is not null"))
    typed["promotions"] = typed_promotions(typed["promotions"].withColumnRenamed("line_no", "promo_row"))
    written = {name: write_and_read_snapshot(spark, df, f"{out_dir}/{name}") for name, df in typed.items()}

    sales_columns = list(SALES_CSV_COLUMNS.values())
    raw = {"sales": read_pos_sales(spark, data_dir), "stores": inputs.store_master(spark, data_dir),
           "promotions": inputs.promo_periods(spark, data_dir)}
    compared = {
        "sales": (written["sales"].select(sales_columns), accepted_sales(raw["sales"]).select(sales_columns)),
        "stores": (written["stores"], current_store_records(raw["stores"]).select("store_key", "store_name")),
        "promotions": (written["promotions"], typed_promotions(raw["promotions"])),
    }
    for name, sides in compared.items():
        n_rows = written[name].count() + raw[name].count()
        write_snapshot(spark, row_differences(*sides, n_rows), f"{out_dir}/{name}_differences")
    return written


def sales_csv_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed sales table of the original files; the other tables are written beside it."""
    written = import_files(spark, data_dir, out_dir or scratch_path(spark, "csv-import"))
    return written["sales"].select("line_no", *SALES_CSV_COLUMNS.values())
