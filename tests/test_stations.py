"""Tests for the station jobs' side outputs, strict JSON parsing and free-text geocoding."""

import json
import random

import pytest

from gridlens.plans import stations
from gridlens.plans.definitions import sql_definitions
from tests.support import (
    assert_matches_sql,
    at,
    run_sql_definition,
    collect_sorted_rows,
    get_sample_dir,
    shuffle_reads,
    read_output_table,
    write_tables,
)


def test_quarantines_malformed_json(spark, tmp_path):
    # Synthetic responses that lenient parsers accept.
    malformed = [
        b"[NaN]",
        b"[1,]",
        b"[01]",
        b'["a\tb"]',
        b"[1] // note",
        b"\xef\xbb\xbf[]",
        b'[1],["x"]]',
    ]
    valid = [b'[{"ID": 1, "ID": 2}]', b'\n[ {"ID" : 3} ]\n']
    files = [
        (n, "station_json", "dump.json", None, None, None, 200, payload)
        for n, payload in enumerate(malformed + valid)
    ]
    stations_df = stations.station_dump_read(
        spark, write_tables(tmp_path / "in", landing_files=files), str(tmp_path)
    )
    assert collect_sorted_rows(stations_df.select("station_id")) == [(2,), (3,)]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "quarantined_responses")
    ) == [(n, "corrupt") for n in range(len(malformed))]


def test_string_elements_are_not_parsed_as_stations_even_with_duplicate_keys(
    spark, tmp_path
):
    # A synthetic response whose last two elements are strings containing serialized JSON objects.
    payload = rb'[{"ID":1,"ID":2},"{\"ID\":9}","\u007B\"ID\":8}"]'
    data_dir = write_tables(
        tmp_path,
        landing_files=[
            (1, "station_json", "dump.json", None, None, None, 200, payload)
        ],
    )
    nulls = (None,) * 5
    stations_df = stations.station_dump_read(spark, data_dir)
    assert collect_sorted_rows(stations_df) == [
        (1, 0, 2, *nulls),
        (1, 1, None, *nulls),
        (1, 2, None, *nulls),
    ]


def test_every_request_has_map_centre_or_unanswered_reason(spark, odd_dir, tmp_path):
    stations.station_search(spark, odd_dir, str(tmp_path))
    status_pdf = run_sql_definition("request_status", odd_dir).sort_values("request_id")
    unanswered_pdf = status_pdf[status_pdf.place_id.isna()]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "unanswered_requests").select(
            "request_id", "reason"
        )
    ) == list(zip(unanswered_pdf.request_id, unanswered_pdf.status, strict=True))
    assert read_output_table(spark, tmp_path, "map_centres").count() == len(
        status_pdf
    ) - len(unanswered_pdf)


def test_geojson_lists_search_results_nearest_first(spark, odd_dir):
    expected = (
        run_sql_definition("station_search", odd_dir)
        .sort_values("nearness")
        .groupby("request_id")
    )
    documents = {
        row.request_id: json.loads(row.geojson)
        for row in stations.search_map_geojson(spark, odd_dir).collect()
    }
    assert documents.keys() == expected.groups.keys()
    for request_id, markers in expected:
        assert documents[request_id]["features"] == [
            {
                "type": "Feature",
                "properties": {
                    "nearness": marker.nearness,
                    "station_id": marker.station_id,
                    "label": marker.label,
                },
                "geometry": {
                    "type": "Point",
                    "coordinates": [marker.longitude, marker.latitude],
                },
            }
            for marker in markers.itertuples()
        ]


@pytest.mark.parametrize(
    "name",
    [
        "place_nearest_stations",
        "place_nearest_stations_approx",
        "place_station_coverage",
    ],
)
def test_spatial_index_matches_brute_force_on_thousands_of_stations(spark, name):
    data_dir = get_sample_dir("sf0.1")
    assert_matches_sql(
        getattr(stations, name)(spark, data_dir), sql_definitions()[name], data_dir
    )


def test_handles_places_with_few_or_no_stations(spark, tmp_path):
    tables = {"places": [(1, "Here", 0.0, 0.0)], "search_requests": [(1, at(), "here")]}
    no_stations_dir = write_tables(tmp_path / "none", **tables)
    assert collect_sorted_rows(
        stations.place_station_coverage(spark, no_stations_dir)
    ) == [(1, 0, None, None)]
    assert collect_sorted_rows(
        stations.station_search_stream(spark, no_stations_dir)
    ) == [(1, 1, "no_stations", [])]

    station_rows = [
        (7, "US", (None, None, 0.0, 180.0)),
        (5, "US", (None, None, 0.0, 1.0)),
        (4, "US", (None, None, 0.0, -1.0)),
    ]
    three_stations_dir = write_tables(
        tmp_path / "three", stations=station_rows, **tables
    )
    result_df = stations.station_search(spark, three_stations_dir)
    assert collect_sorted_rows(result_df.select("nearness", "station_id")) == [
        (1, 4),
        (2, 5),
        (3, 7),
    ]


def test_free_text_geocoding_handles_typos_and_partial_names(spark, tmp_path):
    names = [
        "Vélmont",
        "Vélmont Falls",
        "Marrow's Ferry",
        "Oakhollow Heights",
        "Ash",
        "Salem",
    ]
    eight_word_prefix = (
        "The Ancient And Honourable Borough Beside Westernmost Thistledownshire"
    )
    names += [
        f"{eight_word_prefix} Bridge",
        f"{eight_word_prefix} Crossing",
        "Reno",
        "Palo Alto",
        "Bear",
        "Å",
    ]
    cases = {
        " vélmont": (0, "exact"),
        "Velmont\t": (0, "name"),
        "near Vélmont Falls, main square": (1, "name"),
        "any charger? " * 300 + "marrows ferry": (2, "name"),
        "Vémont Falls": (1, "misspelt"),
        "Marorw's Ferry": (2, "misspelt"),
        "oak hollow": (3, "partial"),
        "Oakholow": (3, "partial_misspelt"),
        "Heights": (3, "partial"),
        "salme": (5, "misspelt"),
        "alemo": (None, None),
        f"near {eight_word_prefix} Crossing": (7, "name"),
        f"{eight_word_prefix} Crosing": (7, "misspelt"),
        "thistledownshire crossing": (7, "partial"),
        "Ask": (4, "misspelt"),
        "Renoo": (8, "misspelt"),
        "Rneo": (8, "misspelt"),
        "Palo": (9, "partial"),
        "Pallo": (9, "partial_misspelt"),
        "near Ash": (4, "name"),
        "near Salemm": (5, "misspelt"),
        "a!": (11, "name"),
        "q": (None, None),
        "?!": (None, None),
        None: (None, None),
    }
    data_dir = write_tables(
        tmp_path,
        places=[(n, name, 1.0, 2.0) for n, name in enumerate(names)],
        search_requests=[(n, at(), text) for n, text in enumerate(cases)] * 2,
    )
    geocoded_df = stations.request_geocode_free_text(spark, data_dir).select(
        "request_id", "place_id", "match"
    )
    assert collect_sorted_rows(geocoded_df) == [
        (n, *expected) for n, expected in enumerate(cases.values())
    ]


def test_free_text_geocoding_resolves_most_misspelt_gazetteer_names(spark, tmp_path):
    rng = random.Random(5)
    places_pdf = run_sql_definition(
        "mappable_places", get_sample_dir("sf0.01")
    ).dropna()
    places_pdf = places_pdf[places_pdf.place_name.str.strip().str.len() > 5]
    names_by_id = dict(
        zip(
            places_pdf.place_id,
            places_pdf.place_name.str.strip().str.lower(),
            strict=True,
        )
    )

    def make_query_with_typo(name):
        typo_index = rng.randrange(len(name))
        return f"chargers in {name[:typo_index]}{rng.choice(['', 'x', 'x' + name[typo_index]])}{name[typo_index + 1 :]} please"

    requests = [
        (place_id, at(), make_query_with_typo(name))
        for place_id, name in names_by_id.items()
    ]
    data_dir = write_tables(
        tmp_path, places=places_pdf.itertuples(index=False), search_requests=requests
    )
    geocoded_rows = stations.request_geocode_free_text(spark, data_dir).collect()
    assert sum(
        names_by_id.get(row.place_id) == names_by_id[row.request_id]
        for row in geocoded_rows
    ) >= 0.95 * len(names_by_id)


def test_free_text_geocoding_shuffle_size_scales_linearly_with_text_length(
    spark, tmp_path
):
    shuffle_bytes = []
    for n_words in (300, 3000):
        text = " ".join(f"word{n:04d}" for n in range(n_words)) + " oakhollow"
        tables = {
            "places": [(1, "Oakhollow Heights", 1.0, 2.0)],
            "search_requests": [(1, at(), text)],
        }
        data_dir = write_tables(tmp_path / str(n_words), **tables)
        with shuffle_reads(
            spark, tmp_path / str(n_words), "Local Bytes Read"
        ) as stages:
            assert (
                stations.request_geocode_free_text(spark, data_dir).first().place_id
                == 1
            )
        shuffle_bytes.append(sum(map(sum, stages.values())))
    assert shuffle_bytes[1] < min(11 * shuffle_bytes[0], 100 * len(text))
