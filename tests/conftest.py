import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from salesmart.session import RECOMMENDED_CONF
from salesmart.sources.schemas import SOURCE_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def size_dir(size: str) -> str:
    return os.path.join(data_root(), size)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("salesmart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="salesmart-tests-"))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return size_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return size_dir("sf0.001")


def duck_for(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in [*SOURCE_SCHEMAS, "events"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    return con
