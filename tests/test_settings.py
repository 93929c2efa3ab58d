"""Tests for flattening JSON settings. All hostnames are fictitious."""

import json
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from rowferry.functions import settings


@pytest.fixture(autouse=True)
def called_in_this_process(monkeypatch):
    """Patch arrow_udf so UDFs run in-process, taking and returning one batch of Arrow arrays instead of columns."""
    monkeypatch.setattr(
        settings.F,
        "arrow_udf",
        lambda func, _: SimpleNamespace(asNondeterministic=lambda: func),
    )


def test_peak_python_memory_does_not_scale_with_batch_size():
    def make_config_json(key):
        return json.dumps(
            {
                "connections": {
                    f"c{i}": {"host": f"h{key}", "pool": {"size": i}} for i in range(10)
                }
            }
        )

    def measure_peak_bytes(file_count):
        files = pa.array([*map(make_config_json, range(file_count)), None])
        tracemalloc.start()
        try:
            parsed = settings.parse_config_file(files)
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        hosts = [
            row and row["connections"][0][1][0]["value"] for row in parsed.to_pylist()
        ]
        assert hosts == [*(f"h{key}" for key in range(file_count)), None]
        return peak

    assert measure_peak_bytes(3000) < 1.5 * measure_peak_bytes(600)


@pytest.mark.parametrize("rows", [0, 1, 20_000])
def test_parse_settings_preserves_list_structure_and_nulls(rows):
    json_lists = pa.array(
        [['{"a": 1.0}', None, "["], None, []] * rows, pa.list_(pa.string())
    )
    setting = {"path": "/a/", "kind": "number", "value": "1.0", "layer": "code"}
    assert (
        settings.parse_settings(json_lists, "code", "/").to_pylist()
        == [[[setting], None, None], None, []] * rows
    )
