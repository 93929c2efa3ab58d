import pytest
from hypothesis import HealthCheck, Phase, settings

from rowferry.session import start_session
from rowferry.sources.table import TableFolder
from tests import awkward_tables
from tests.support import LARGE_TABLE_CONF, get_data_dir

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.log.level": "FATAL",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the input directories for the sample, generated edge-case and empty datasets."""
    sample_dir = get_data_dir("sf0.001")
    return {
        "given": sample_dir,
        "awkward": awkward_tables.write(sample_dir, tmp_path_factory.mktemp("awkward")),
        "empty": awkward_tables.write_empty_tables(
            sample_dir, tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture(params=["given", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def store(spark, tmp_path):
    """Return a TableFolder whose name needs escaping in paths and glob patterns."""
    return TableFolder(spark, str(tmp_path / "my tables [100%]"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure):
    for name, value in LARGE_TABLE_CONF.items():
        configure(name, value)
