"""Load paths: configurable ETL, JDBC append, layer DDL and CSV reading."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from emporium.plans import customers
from emporium.session import new_run_dir
from emporium.sources.files import read_csv_by_position
from emporium.sources.lake import  write_table
from emporium.sources.tables import ShopTables
from emporium.specs import CUSTOMERS


def test_csv_by_position_keeps_quoted_empty_and_unquoted_null(spark):
    # Made-up rows for the test.
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("﻿CUSTOMER_ID,NAME,GENDER,EMAIL,PHONE,COUNTRY,REGISTRATION_DATE,ACQUISITION_CHANNEL_ID\n")
        f.write('1,"Ann ""Lee""\t","","a@x.test","+1 55","US ",2021-01-02T03:04:05.123456,3\n')
        f.write('2,,"M",,"0",,2021-01-02T03:04:05.000000,\n')
    rows = read_csv_by_position(spark, folder, CUSTOMERS.schema).orderBy("customer_id").collect()
    assert rows[0].name == 'Ann "Lee"\t' and rows[0].gender == "" and rows[0].country == "US "
    assert rows[1].name is None and rows[1].acquisition_channel_id is None
    assert rows[0].registration_date.microsecond == 123456


def test_small_day_partitions_are_written_by_several_tasks(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1m")
    ShopTables(spark, sf0001)
    path = new_run_dir(spark, "days")
    rows = spark.range(20_000).selectExpr("id", "timestamp_seconds(86400 * (id % 200)) AS at", "sha2(string(id), 256) AS text")
    write_table(rows, path, day_partition_of="at")
    files = spark.read.parquet(path).select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct()
    assert files.count() > 1
