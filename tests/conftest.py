import pytest

from kilocast.session import build_session
from kilocast.sources.warehouse import Warehouse
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a DST gap to expose accidental time zone conversion of local timestamps.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.01") if request.param == "sample" else awkward_folder
