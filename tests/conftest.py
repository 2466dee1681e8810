import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("dqkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Each test session writes to its own folder inside the shared checkpoint area.
    root = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        os.makedirs(root, exist_ok=True)
        session.conf.set("spark.dqkit.workspace", tempfile.mkdtemp(prefix="dqkit-tests-", dir=root))
    else:
        ws = tempfile.mkdtemp(prefix="dqkit-tests-")
        session.sparkContext.setCheckpointDir(os.path.join(ws, "checkpoints"))
        session.conf.set("spark.dqkit.workspace", ws)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path
