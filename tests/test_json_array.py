"""Arrays in one file, cut at every possible place, come back element by element."""

import json
import random

import pytest

from sparkwrangle.sources.json_array import read_json_array, typed_elements

VALUES = [{"a": 'x"],[{\\', "b": [1, {"c": "\\\""}]}, [], {}, "a,\\", 'é"', "\\\\\\", 12.5, None, True, [[","], "]"], {"k": {}}, "", {"long": "\\\"," * 40}]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50, 10_000])
def test_every_border(spark, tmp_path, size):
    values = random.Random(size).sample(VALUES * 2, len(VALUES) if size < 5 else 2 * len(VALUES))
    path = tmp_path / "export.json"
    path.write_text(" " + json.dumps(values, ensure_ascii=False, indent=size % 2 or None) + "\n", encoding="utf-8")
    got = [json.loads(r.element) for r in read_json_array(spark, str(path), max(size, -(-path.stat().st_size // 300))).collect()]
    assert sorted(got, key=repr) == sorted(values, key=repr)


@pytest.mark.parametrize("text", ["", "{}", "[1, 2", '["a]', "1"])
def test_damaged_files(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(ValueError):
        read_json_array(spark, str(tmp_path / "bad.json"), 3)


def test_no_elements_and_types(spark, tmp_path):
    (tmp_path / "none.json").write_text("[ ]")
    assert read_json_array(spark, str(tmp_path / "none.json")).count() == 0
    (tmp_path / "two.json").write_text('[{"id": 1, "t": " x\\u00e9\\n"}, {"t": null}]')
    found = typed_elements(read_json_array(spark, str(tmp_path / "two.json")), "id long, t string")
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, " xé\n"), (None, None)]
