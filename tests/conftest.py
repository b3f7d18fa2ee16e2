import pytest

from perkmill.session import build_local_session
from tests.dirty_folder import write_dirty_copy
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory):
    return write_dirty_copy(data_dir("sf0.01"), tmp_path_factory.mktemp("dirty"))


@pytest.fixture(params=["given", "dirty"])
def folder(request):
    """Parametrize tests over the original data directory and a copy with injected data errors."""
    return (
        data_dir()
        if request.param == "given"
        else request.getfixturevalue("dirty_folder")
    )
