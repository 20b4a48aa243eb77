"""Tests for parallel reads of large files, checked against Python's parsers. All files and their defects are synthetic."""

import csv
import gzip
import io
import json
from random import Random

import pytest

from chargegrid.plans import network
from chargegrid.sources import collection
from chargegrid.sources.collection import read_features
from chargegrid.sources.delimited import find_layouts, read_multiline_csv
from chargegrid.sources.feeds import read_csv_feed, read_feature_collection
from tests.helpers import (
    sort_rows,
    collect_dicts,
    settings,
    collect_sorted_tuples,
    work_done,
    write_feeds,
)
from tests.odd_feeds import make_square_ring

COLUMNS = ["a", "b", "c"]


def override_split_size(spark, split_bytes, batch=10_000):
    return settings(
        spark,
        {
            "files.maxPartitionBytes": split_bytes,
            "execution.arrow.maxRecordsPerBatch": batch,
        },
    )


def read(spark, path, text, delimiter=","):
    path.write_bytes(text.encode())
    (layout,) = find_layouts(spark, str(path), delimiter)
    return collect_sorted_tuples(read_multiline_csv(spark, layout, COLUMNS))


def to_csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def reference_parse_csv(text):
    _, *rows = csv.reader(io.StringIO(text, newline=""))
    return sort_rows(
        tuple(field or None for field in [*row, "", ""][:3]) for row in rows if row
    )


@pytest.mark.parametrize(
    "split, batch, delimiter, ending", [(61, 3, ",", "\r\n"), (257, 100, ";", "\n")]
)
def test_csv_fields_round_trip_across_split_boundaries(
    spark, tmp_path, split, batch, delimiter, ending
):
    rng = Random(split)
    tokens = [
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\r\n",
        "\\",
        " ",
        "é",
        "﻿",
        "\0",
        "x,y,z\n",
        "1",
    ]
    rows = [
        (f"{i}", *("".join(rng.choices(tokens, k=rng.randrange(7))) for _ in "bc"))
        for i in range(200)
    ]
    rows += [
        ("looks", "like,a,record\n" * 60, 'and "\n" like,""quoted,ones""\n' * 30),
        ("﻿", " ", ""),
    ] * 2
    rng.shuffle(rows)
    text = "﻿" + to_csv_text(
        [["A", "b", "c"], *rows], delimiter=delimiter, lineterminator=ending
    )
    with override_split_size(spark, split, batch):
        actual = read(spark, tmp_path / "file.csv", text, delimiter)
    assert actual == sort_rows(tuple(field or None for field in row) for row in rows)


@pytest.mark.parametrize("seed", range(3))
def test_malformed_csv_matches_sequential_parser(spark, tmp_path, seed):
    text = (
        "a,b,c\n"
        + "".join(
            Random(seed).choices('x,"\n', weights=[6, 4, 1 + 2 * seed, 3], k=1500)
        )
        + ',"cut\noff'
    )
    with override_split_size(spark, 37):
        assert read(spark, tmp_path / "file.csv", text) == reference_parse_csv(text)


def test_reads_unquoted_and_header_only_files(spark, tmp_path):
    text = "a,b,c\n\n" + "".join(f"{i},,x\n" for i in range(100)) + "last"
    with override_split_size(spark, 100):
        assert read(spark, tmp_path / "plain.csv", text) == reference_parse_csv(text)
        assert read(spark, tmp_path / "empty.csv", '\n\nc,"two\nlines",a') == []
        assert (
            read(spark, tmp_path / "twice.csv", 'c,"two\nlines",a,A\n1,2,3,4\n' * 2)
            == [("3", None, "1")] * 2
        )


def test_mostly_unquoted_file_is_read_with_minimal_shuffle(spark, tmp_path):
    rows = [
        (f"{n}", "two\nlines\n" if n % 7000 == 0 else "one line", "x" * 30)
        for n in range(20_000)
    ]
    with override_split_size(spark, 2**16), work_done(spark, tmp_path) as metrics:
        actual = read(spark, tmp_path / "file.csv", to_csv_text([COLUMNS, *rows]))
    assert actual == sorted(rows)
    assert metrics.scanning_tasks > 10 and metrics.rows_shuffled < 100


def test_lines_inside_field_spanning_splits_are_not_parsed_as_records(
    spark, tmp_path, any_size
):
    unquoted_rows = [(f"{n}", "b", "c") for n in range(100)]
    rows = [
        *unquoted_rows,
        ("long", "1,b,c\n" * 200, "c"),
        *unquoted_rows,
        ("short", "\n", "c"),
        *unquoted_rows,
    ]
    with override_split_size(spark, 150, batch=7):
        assert read(
            spark, tmp_path / "file.csv", to_csv_text([COLUMNS, *rows])
        ) == sorted(rows)


def test_status_directory_is_scanned_once(spark, tmp_path):
    status_dir = tmp_path / "polls"
    status_dir.mkdir()
    (status_dir / "1.csv").write_text("id_pdc;statut_pdc\n" + "A;x\n" * 5000)
    (status_dir / "2.csv.gz").write_bytes(
        gzip.compress(b"statut_pdc;id_pdc\n" + b"y;B\n" * 5000)
    )
    with work_done(spark, tmp_path) as metrics:
        actual = collect_sorted_tuples(
            read_csv_feed(spark, str(status_dir), "municipal_status"),
            "id_pdc",
            "statut_pdc",
        )
    assert (
        actual == [("A", "x")] * 5000 + [("B", "y")] * 5000
        and metrics.rows_scanned == 10_000
    )


def test_rejects_unterminated_csv_header(spark, tmp_path):
    (tmp_path / "file.csv").write_text('a,"b\n' + "1,2\n" * 300_000)
    with pytest.raises(ValueError, match="CSV header"):
        find_layouts(spark, str(tmp_path / "file.csv"), ",")


def make_feature(district, **properties):
    geometry = {
        "coordinates": [make_square_ring(2, 48, 2 + district, 49)],
        "type": "Polygon",
    }
    return {"geometry": geometry, "properties": {"c_ar": district, **properties}}


@pytest.mark.parametrize(
    "split, block, layout",
    [(173, 1, {}), (1500, 400, {"indent": 2}), (2**20, 2**20, {})],
)
def test_feature_indexes_are_stable_across_block_boundaries(
    spark, tmp_path, monkeypatch, split, block, layout
):
    monkeypatch.setattr(collection, "BLOCK_BYTES", block)
    edge_case_names = ['}}]"', "\\", '\\"{[', ', "features": [{}]', "é}" * 150, ""]
    features = [
        make_feature(i, name=edge_case_names[i % 6], features=[{"nested": [{}]}])
        for i in range(24)
    ]
    features[3:3] = [None, {}, 7, "a}b"]
    ignored_members = {
        "links": [{"a": 1}, {}],
        "crs": {"features": [make_feature(99)]},
        'my "features': [{}],
        "name": "}{[",
    }
    document = {
        **ignored_members,
        "features": features,
        "bbox": [1, 2],
        "after": [make_feature(98)],
    }
    (tmp_path / "map.geojson").write_text(
        json.dumps(document, ensure_ascii=False, **layout), "utf-8"
    )
    with override_split_size(spark, split):
        actual = collect_sorted_tuples(
            read_features(spark, str(tmp_path / "map.geojson"))
        )
    assert [(index, json.loads(text)) for index, text in actual] == list(
        enumerate(features)
    )


def test_features_are_indexed_in_file_order_skipping_empty_and_truncated_files(
    spark, tmp_path
):
    valid_json = json.dumps({"features": [make_feature(1), make_feature(2)]})
    for name, text in {
        "a": valid_json + "\n",
        "b": '{"features": [ ]}',
        "c": valid_json[:-9],
        "d": "",
        "e": valid_json,
    }.items():
        (tmp_path / name).write_text(text)
    assert collect_sorted_tuples(
        read_feature_collection(spark, str(tmp_path)), "feature_no", "c_ar"
    ) == list(enumerate([1, 2, 1, 2]))


def test_single_line_geojson_is_read_in_parallel_with_minimal_shuffle(spark, tmp_path):
    path = tmp_path / "map.geojson"
    path.write_text(
        json.dumps({"features": [make_feature(i % 20) for i in range(40_000)]})
    )
    with override_split_size(spark, 2**18), work_done(spark, tmp_path) as metrics:
        actual = collect_sorted_tuples(
            read_feature_collection(spark, str(path)), "feature_no", "c_ar"
        )
    assert actual == [(i, i % 20) for i in range(40_000)]
    assert (
        metrics.most_rows_scanned < metrics.rows_scanned / 15
        and metrics.rows_shuffled < 200
    )


def test_map_layer_has_geometry_and_district_metrics_for_each_boundary(spark, tmp_path):
    features = [
        {"geometry": None, "properties": {"c_ar": 1}},
        make_feature(1),
        make_feature(2),
        make_feature(1),
    ]
    (tmp_path / "map.geojson").write_text(json.dumps({"features": features}))
    (tmp_path / "census.csv").write_text(
        "CODGEO,pop_total,pop_majeurs_18plus\n75102,8,7\n"
    )
    points = [
        {"point_id": status, "district": 1, "status": status}
        for status in ("libre", "occupe", "inconnu")
    ]
    data_dir = write_feeds(tmp_path / "data", stored_points=points)
    layer_df = network.district_map_layer(
        spark, data_dir, str(tmp_path / "map.geojson"), str(tmp_path / "census.csv")
    )
    actual = collect_sorted_tuples(
        layer_df,
        "file_position",
        "district",
        "max_longitude",
        "availability_pct",
        "adult_pct",
        "stress",
    )
    assert actual == [
        (2, 1, 3.0, 50.0, None, None),
        (3, 2, 4.0, None, 87.5, None),
        (4, 1, 3.0, 50.0, None, None),
    ]
    assert all(
        row["geometry"] == [make_feature(row["district"])["geometry"]["coordinates"]]
        for row in collect_dicts(layer_df)
    )
