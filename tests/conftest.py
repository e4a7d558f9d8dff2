import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feescope.models.features import FeatureSpace
from feescope.plans import inputs, training
from feescope.session import build_session
from feescope.workspace import materialize
from tests.messy_tables import write_messy_tables
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, small_dir) -> str:
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder, Path(small_dir))
    return str(folder)


@pytest.fixture(params=["small", "huge"])
def either_size(request, spark):
    """Run a test against both the small-input and large-input code paths."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def prepared(spark, small_dir):
    return materialize(inputs.prepared(spark, small_dir))


@pytest.fixture(scope="session")
def features(prepared):
    return FeatureSpace.learn(prepared)


@pytest.fixture(scope="session")
def full_size_fits(spark, medium_dir):
    """Yield futures for tree model training jobs with production hyperparameters, keyed by job name."""
    session = spark.newSession()
    jobs = (
        training.random_forest,
        training.gradient_boosting,
        training.subsampled_boosting,
    )
    jobs += (training.temporal_holdout, training.retrain_after_release)
    with ThreadPoolExecutor(len(jobs)) as pool:
        yield {job.__name__: pool.submit(job, session, medium_dir) for job in jobs}


def _waits_for_fits(test: pytest.Item) -> bool:
    return "full_size_fits" in test.fixturenames


@pytest.fixture(scope="session", autouse=True)
def start_fits_early(request):
    """Start training in the background, as it takes minutes but few cores. Dependent tests run last."""
    if any(map(_waits_for_fits, request.session.items)):
        request.getfixturevalue("full_size_fits")


def pytest_collection_modifyitems(items):
    items.sort(key=_waits_for_fits)
