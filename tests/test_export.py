"""Tests that CSV exports parse to the same records regardless of file layout or block splits."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from catalytics.plans.load import load_catalogue
from catalytics.schema import LISTING_FIELDS, RECORD_FIELDS, TRACK_FIELDS
from catalytics.sources import csv_lines
from catalytics.sources.archive import restored, unpacked
from catalytics.sources.export import Export, ExportOptions, LayoutError
from catalytics.sources.files import MissingInputError
from catalytics.sources.records import (
    INDEXED_HEADER,
    PLAIN_HEADER,
    find_malformed_records,
    parse_fields,
    split_records,
)
from tests import odd_rows
from tests.support import (
    assert_results_equal,
    csv_record,
    make_df,
    make_listing,
    collect_sorted_rows,
)

VALUE_COLUMNS = [*LISTING_FIELDS, "is_listing", "field_count"]
ERROR_COLUMNS = ["reason", "bad_columns", "record"]


@pytest.fixture(params=[False, True], ids=["whole", "split"])
def in_blocks(request, configure):
    """Run the test with one block per file, then with many blocks to simulate a large file."""
    if request.param:
        configure({"spark.sql.files.maxPartitionBytes": "700"})
    return request.param


def read(spark, path, *columns):
    """Return the selected listing columns and the (reason, text) of each malformed record."""
    with Export(spark, str(path)).records(reread=True) as records_df:
        malformed_df = find_malformed_records(records_df).select("reason", "record")
        return collect_sorted_rows(
            records_df.filter("is_listing").select(*columns)
        ), collect_sorted_rows(malformed_df)


def test_file_parsing_matches_per_record_parsing(spark, tmp_path, in_blocks):
    path = tmp_path / "export.csv"
    path.write_text(
        "".join(f"{record}\n" for _, _, record in odd_rows.RECORDS), encoding="utf-8"
    )
    expected_df = parse_fields(
        split_records(make_df(spark, odd_rows.RECORDS, RECORD_FIELDS))
    )
    with Export(spark, str(path)).records() as records_df:
        assert_results_equal(
            records_df.select(VALUE_COLUMNS), expected_df.select(VALUE_COLUMNS)
        )
        assert_results_equal(
            find_malformed_records(records_df).select(ERROR_COLUMNS),
            find_malformed_records(expected_df).select(ERROR_COLUMNS),
        )
        assert collect_sorted_rows(records_df.select("file_name").distinct()) == [
            ("export.csv",)
        ]
        assert (records_df.select("block").distinct().count() > 5) == in_blocks


def test_records_without_index_are_numbered_by_position(spark, tmp_path, in_blocks):
    file_names = ["a b.csv", "Z.csv"]
    for name in file_names:
        rows = (
            make_listing(0, f"{name} {n}", track_name="line\n" * (n % 4) * 70)
            for n in range(1, 13)
        )
        lines = [PLAIN_HEADER, *(csv_record(row, TRACK_FIELDS) for row in rows)]
        (tmp_path / name).write_text("\n\n".join(lines), encoding="utf-8-sig")
    with Export(spark, str(tmp_path)).listings() as listings_df:
        actual = collect_sorted_rows(
            listings_df.select("row_no", "file_name", "place", "track_id")
        )
    positions = [
        (name, n, f"{name} {n}") for name in sorted(file_names) for n in range(1, 13)
    ]
    assert actual == [
        (row_no, *position) for row_no, position in enumerate(positions, 1)
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_handles_line_endings_bom_and_gzip(spark, tmp_path, end):
    rows = [
        make_listing(1, "a", track_genre="x,y"),
        make_listing(2, "b", artists="1\r\n2\r3\n"),
    ]
    text = "\ufeff" + "".join(
        line + end for line in [INDEXED_HEADER, *map(csv_record, rows)]
    )
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(text.encode()))
    with Export(spark, str(tmp_path)).listings() as listings_df:
        assert_results_equal(
            listings_df.select(*LISTING_FIELDS), make_df(spark, rows, LISTING_FIELDS)
        )


@pytest.mark.parametrize("block_bytes", ["128m", "5k"])
def test_special_characters_round_trip(spark, configure, block_bytes):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    # Build synthetic strings from characters that commonly break CSV parsers.
    rng, characters = random.Random(7), '"",,\n\n\r\\ \t#\'x\x00\x85🎶'

    def make_random_text():
        return "".join(rng.choices(characters, k=rng.randint(1, 6)))

    string_columns = [name for name, dtype in TRACK_FIELDS.items() if dtype == "string"]
    rows = [
        make_listing(n, **{name: make_random_text() for name in string_columns})
        for n in range(3000)
    ]
    expected_df = make_df(spark, rows, LISTING_FIELDS)
    archive_df = make_df(
        spark, [(row["row_no"], "a", csv_record(row)) for row in rows], RECORD_FIELDS
    )
    assert_results_equal(
        parse_fields(split_records(archive_df)).select(*LISTING_FIELDS), expected_df
    )
    with unpacked(archive_df) as path, Export(spark, path).listings() as listings_df:
        assert_results_equal(listings_df.select(*LISTING_FIELDS), expected_df)


def test_long_malformed_records_report_field_count_and_full_text(spark, tmp_path):
    valid_records = (
        csv_record(make_listing(n, n, artists='a,"\n' * (n % 1500)))
        for n in range(3000)
    )
    records = [
        f"{text},more" if n % 2 else text.rpartition(",")[0]
        for n, text in enumerate(valid_records)
    ]
    (tmp_path / "export.csv").write_text("\n".join([INDEXED_HEADER, *records]))
    with Export(spark, str(tmp_path)).records() as parsed_df:
        actual = collect_sorted_rows(
            find_malformed_records(parsed_df).select("row_no", "field_count", "record")
        )
    assert actual == [(n, 22 if n % 2 else 20, text) for n, text in enumerate(records)]


def test_unpacked_archive_has_header_in_every_part_file(spark):
    archive_df = spark.range(0, 24_000, 1, 2).selectExpr(
        "id AS record_no", "id || ',x' AS record"
    )
    with unpacked(archive_df) as path:
        parts = [part.read_text().splitlines() for part in Path(path).glob("part-*")]
    assert len(parts) > 1 and {lines[0] for lines in parts} == {INDEXED_HEADER}
    assert sum(len(lines) - 1 for lines in parts) == 24_000


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_stray_and_unclosed_quotes_never_merge_records(spark, tmp_path, in_blocks, end):
    # Synthetic titles as (raw, parsed) pairs. Some have deliberately malformed quoting.
    titles = [
        ('The 12" mix', 'The 12" mix'),
        ('"x\r\ny\n"', "x\r\ny\n"),
        ('"never closed', '"never closed'),
        *[("Song", "Song")] * 12,
        ('"Yes, Sir"', "Yes, Sir"),
        ('7"', '7"'),
    ] * 3 + [('"open to the end', '"open to the end'), ("Song", "Song")]
    records = [
        csv_record(make_listing(n, n)).replace("Song", raw)
        for n, (raw, _) in enumerate(titles)
    ]
    (tmp_path / "export.csv").write_bytes(
        end.join([INDEXED_HEADER, *records, "a note"]).encode()
    )
    expected = [(n, title, "pop") for n, (_, title) in enumerate(titles)]
    actual = read(spark, tmp_path, "row_no", "track_name", "track_genre")
    assert actual == (expected, [("bad_index", "a note")])


def test_quote_closed_beyond_max_record_lines_does_not_merge_lines(
    spark, tmp_path, in_blocks, monkeypatch
):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_LINES", 3)
    titles = [
        '"far',
        *["Song"] * 30,
        'away"',
        '"1\n2\n3"',
        '"four',
        "Song",
        "Song",
        'lines"',
    ]
    records = [
        csv_record(make_listing(n, n)).replace("Song", text)
        for n, text in enumerate(titles)
    ]
    (tmp_path / "export.csv").write_text("\n".join([INDEXED_HEADER, *records]))
    titles[32] = "1\n2\n3"
    assert read(spark, tmp_path, "row_no", "track_name") == (
        list(enumerate(titles)),
        [],
    )


def test_blocks_are_stable_when_partition_size_changes(spark, tmp_path, configure):
    records = [csv_record(make_listing(n, n, track_name="a\nb")) for n in range(50)]
    (tmp_path / "export.csv").write_text("\n".join([INDEXED_HEADER, *records]))
    export = Export(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    with export.listings() as listings_df:
        assert collect_sorted_rows(listings_df.select("track_name")) == [("a\nb",)] * 50


def test_field_can_span_multiple_blocks(spark, tmp_path, in_blocks, monkeypatch):
    monkeypatch.setattr(csv_lines, "BROADCAST_BLOCKS", 0)
    monkeypatch.setattr(csv_lines, "BROADCAST_LINES", 0)
    titles = [
        "\n",
        ",\n,",
        '"\n' * 900,
        "x" * 2000 + "\n\n" + "y" * 2000,
        "\n" * 1500,
    ] * 2
    rows = [
        make_listing(n, f"t{n}", track_name=title, artists="a\n")
        for n, title in enumerate(titles)
    ]
    text = "\n".join([INDEXED_HEADER, *map(csv_record, rows)])
    (tmp_path / "export.csv").write_text(text)
    expected = [
        (int(row[0]), row[4]) for row in list(csv.reader(io.StringIO(text)))[1:]
    ]
    assert read(spark, tmp_path, "row_no", "track_name") == (expected, [])


def test_malformed_input_parsing_is_independent_of_block_size(
    spark, tmp_path, configure
):
    # Fuzz the parser with random lines that have all kinds of deliberately malformed quoting.
    malformed_text = "".join(
        random.Random(3).choices(['"', ",", "\n", "\r\n", "\n1,", "x"], k=6000)
    )
    (tmp_path / "export.csv").write_bytes(
        f"{INDEXED_HEADER}\n{malformed_text}".encode()
    )
    listings, malformed_records = read(spark, tmp_path, "track_id", "artists")
    assert sum(
        record.count("x") for _, record in malformed_records
    ) == malformed_text.count("x")
    configure({"spark.sql.files.maxPartitionBytes": "90"})
    assert read(spark, tmp_path, "track_id", "artists") == (listings, malformed_records)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, in_blocks):
    layouts = {
        "a.csv": list(LISTING_FIELDS),
        "b.csv": list(TRACK_FIELDS),
        "c.csv": ["row_no", *reversed(TRACK_FIELDS)],
        "d.csv": ["label", *(name for name in TRACK_FIELDS if name != "tempo")],
    }
    expected = []
    for name, columns in layouts.items():
        ids = ["track_id", *(f"t{n}" for n in range(8))]
        records = [
            csv_record(make_listing(9 - n, i, label="x"), columns)
            for n, i in enumerate(ids)
        ]
        header = ",".join(columns).removeprefix("row_no")
        (tmp_path / name).write_text(
            "\n".join([header, *records[:4], header, *records[4:]])
        )
        tempo = 120.0 if "tempo" in columns else None
        expected += [(name, n, i, "Band", "Song", tempo) for n, i in enumerate(ids, 1)]
    columns = ["file_name", "place", "track_id", "artists", "track_name", "tempo"]
    assert read(spark, tmp_path, *columns) == (expected, [])


def test_headerless_file_keeps_all_records(spark, tmp_path):
    (tmp_path / "1.csv").write_text(INDEXED_HEADER)
    (tmp_path / "2.csv").write_text(
        "\n".join(csv_record(make_listing(n, n)) for n in range(5))
    )
    with Export(spark, str(tmp_path)).listings() as listings_df:
        assert listings_df.count() == 5


def test_null_markers_can_be_disabled(spark, tmp_path):
    record = csv_record(make_listing(1, "a", track_name="None", album_name=""))
    (tmp_path / "export.csv").write_text(f"{INDEXED_HEADER}\n{record}\n")
    with Export(
        spark, str(tmp_path), ExportOptions(null_spellings=())
    ).listings() as listings_df:
        assert collect_sorted_rows(listings_df.select("track_name", "album_name")) == [
            ("None", None)
        ]


def test_restored_archive_preserves_record_order_across_part_files(
    spark, as_on_a_cluster
):
    archive_rows = [
        (
            n * 1000,
            "big.csv" if n % 9 else "small.csv",
            csv_record(make_listing(0, n), TRACK_FIELDS),
        )
        for n in reversed(range(200))
    ]
    with restored(make_df(spark, archive_rows, RECORD_FIELDS), PLAIN_HEADER) as path:
        with Export(spark, path).listings() as listings_df:
            big_file_rows = (
                listings_df.filter("file_name = 'big.csv'").orderBy("place").collect()
            )
    assert [int(row.track_id) for row in big_file_rows] == [
        n for n in range(200) if n % 9
    ]
    assert len({row.file_path for row in big_file_rows}) > 4


def test_missing_input_and_schema_mismatch_raise_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        Export(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(MissingInputError, match="header"), Export(
        spark, str(tmp_path)
    ).records():
        pass
    (tmp_path / "export.csv").write_text(
        f"{INDEXED_HEADER}\n{csv_record(make_listing(1, 'a'))}"
    )
    (tmp_path / "other.csv").write_text("track_id,plays\n1,2\n")
    with pytest.raises(
        LayoutError, match="other.csv lacks the track fields track_name, artists"
    ):
        load_catalogue(spark, str(tmp_path), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
