"""CSV records with line numbers and GeoJSON layers, from small files made up for the tests."""

from __future__ import annotations

import csv
import json
import random

from roadpulse.plans import roads
from roadpulse.sources.csv_files import read_numbered_records
from roadpulse.sources.geojson import read_road_features


def test_records_keep_values_and_numbers_across_blocks(spark, tmp_path):
    rng = random.Random(7)
    value = lambda: "".join(rng.choices(['"', ",", "\n", "\r", "\r\n", " ", "\t", "a", "Ệ", "01", "\\", "'"], k=rng.randint(0, 6)))
    expected = []
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        rows = [[value() for _ in "xyz"] for _ in range(400)] + [["01", "nan", ""]] * 2
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([["x", "y", "z"], *rows])
        expected += [(name, i, *row) for i, row in enumerate(rows, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)       # many blocks, cut anywhere
    try:
        got = read_numbered_records(spark, str(tmp_path), ["x", "y", "z"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.file_path.rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(expected)


def feature(name, length, kind, coordinates):
    return {"type": "Feature", "properties": {"name": name, "length": length}, "geometry": {"type": kind, "coordinates": coordinates}}


def test_geojson_layer(spark, smoke_dir, tmp_path):
    a, b, c = [[105.5, 21.0], [105.25, 21.5]], [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]], [[7.0, 8.0], [9.0, 1.5]]
    features = [feature(None, 3.0, "LineString", a), feature("Main", 10.5, "LineString", a), feature("Side", None, "Point", [1.0, 2.0]),
                feature("Main", 2.0, "MultiLineString", [b, c]), feature("nan", 1.0, "LineString", a), feature("Main", None, "LineString", None)]
    (tmp_path / "in.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    out = tmp_path / "out"
    got = {r.id: r for r in roads.road_map_layer(spark, smoke_dir, str(tmp_path / "in.geojson"), str(out)).collect()}
    assert {i: (r.name, r.total_length, r.coordinates) for i, r in got.items()} == {
        "LOC_0": ("Main", 12.5, [a, b, c]), "LOC_1": ("Side", 0.0, [])}
    written = json.loads("".join(p.read_text() for p in sorted(out.glob("part-*"))))
    assert [f["properties"]["name"] for f in written["features"]] == ["Main", "Side"]
    assert written["features"][0]["geometry"] == {"type": "MultiLineString", "coordinates": [a, b, c]}
    assert written["features"][0]["properties"]["label"] == got["LOC_0"].label


def test_no_geojson_gives_an_empty_map(spark, smoke_dir, tmp_path):
    assert roads.road_map_layer(spark, smoke_dir, str(tmp_path / "none"), str(tmp_path / "out")).count() == 0
    written = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*")))
    assert json.loads(written) == {"type": "FeatureCollection", "features": []}


def test_geojson_with_features_on_lines_is_read_in_parts(spark, tmp_path):
    features = [{"type": "Feature", "properties": {"name": f"Road {i}", "length": 1.5 * i},
                 "geometry": {"type": "LineString", "coordinates": [[i, 1.5], [i, 2]]}} for i in range(500)]
    document = {"type": "FeatureCollection", "features": features}
    lines = '{"type": "FeatureCollection", "features": [\n' + ",\n".join(map(json.dumps, features)) + "\n]}\n"
    for name, text in (("lines", lines), ("one", json.dumps(document)), ("indented", json.dumps(document, indent=1))):
        (tmp_path / f"{name}.geojson").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        got = {n: read_road_features(spark, str(tmp_path / f"{n}.geojson")) for n in ("lines", "one", "indented")}
        rows = {n: sorted((r.feature_no, r.properties.name, json.loads(r.geometry.coordinates)) for r in df.collect()) for n, df in got.items()}
        assert "FileScan text" in got["lines"]._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows["lines"] == rows["one"] == rows["indented"]
    assert [r[:2] for r in rows["lines"]] == [(i, f"Road {i}") for i in range(500)]
