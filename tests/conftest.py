"""Shared fixtures: a small local Spark session and the input data folders."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyworks.session import build_session
from tallyworks.sources.files import Folder
from tests.awkward_tables import generate_edge_case_tables
from tests.support import publish_or_stop, write_inputs

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)
OUTCOME_KEY = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run the cases of a `concurrent` test in parallel, since one small job leaves most cores idle.

    Each case gets its own Spark session and `tmp_path`, and shares all other fixtures.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    test_func = pyfuncitem.function
    shared_args = pyfuncitem.funcargs
    if OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(6) as pool:
            for index, item in enumerate(pyfuncitem.session.items):
                if item.function is test_func:
                    case_args = (
                        shared_args
                        | item.callspec.params
                        | {"spark": shared_args["spark"].newSession()}
                    )
                    if "tmp_path" in case_args:
                        case_args["tmp_path"] /= str(index)
                    kwargs = {
                        name: case_args[name]
                        for name in inspect.signature(test_func).parameters
                    }
                    item.stash[OUTCOME_KEY] = pool.submit(test_func, **kwargs)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(autouse=True)
def stoppable_commits(monkeypatch):
    monkeypatch.setattr(Folder, "publish_text", publish_or_stop)


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log_dir):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Most code runs once, on few rows, so the JVM's optimizing compiler doesn't pay off.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving, far from UTC, to catch time zone-dependent results.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
