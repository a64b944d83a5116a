import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from playmart.scratch import ScratchDir
from playmart.session import SETTINGS
from playmart.warehouse.store import Warehouse
from tests.awkward_data import write_awkward_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a daylight saving time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


class DatasetFolders(dict):
    def __missing__(self, name):
        return str(sample_root() / name)


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the sample datasets, or skip the test if it is not configured."""
    return sample_root()


@pytest.fixture(scope="session")
def dataset_folders(tmp_path_factory):
    """Map names to folders for the sample datasets and the generated edge-case and empty datasets."""
    folders = DatasetFolders()
    for name, write_dataset in {
        "awkward": write_awkward_dataset,
        "empty": write_empty_dataset,
    }.items():
        folder = tmp_path_factory.mktemp(name)
        write_dataset(folder)
        folders[name] = str(folder)
    return folders


@pytest.fixture
def dataset(request, dataset_folders):
    """Return the folder of the dataset that the test is parametrized with."""
    return dataset_folders[request.param]


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def saved_rows(monkeypatch):
    """Record the row count of every intermediate result that the test writes to a scratch directory."""
    row_counts, original_save = [], ScratchDir.save

    def save_and_count(scratch, df):
        saved_df = original_save(scratch, df)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in saved_df.inputFiles())
        )
        return saved_df

    monkeypatch.setattr(ScratchDir, "save", save_and_count)
    return row_counts


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
