import gzip

import pytest

from tests.helpers import EXTREME_ID_EDGES, assert_rows_equal, frame
from wedgework.sources import edge_files, profile_files
from wedgework.sources.profile_files import ESTIMATE, EXACT
from wedgework.sources.text_lines import read_numbered_lines, restore_text_files

# Synthetic input lines, most of them intentionally malformed.
VALID_LINES = ["1, 2", '\t+03 ,-4,extra,"open', "5,5", "1, 2"]
MALFORMED_LINES = [
    "src,dst",
    "",
    " \t",
    "#1,2",
    "1;2",
    '"1","2"',
    "1.0,2",
    "1,",
    "9223372036854775808,1",
]


@pytest.fixture
def dirty_file(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_bytes("\r\n".join(VALID_LINES + MALFORMED_LINES).encode())
    return str(path)


def read_output_lines(directory, pattern):
    return [
        line
        for path in sorted(directory.glob(pattern))
        for line in path.read_text().splitlines()
    ]


def test_malformed_lines_are_counted_and_quarantined(spark, tmp_path, dirty_file):
    result = edge_files.load_edge_list(
        spark, dirty_file, quarantine=str(tmp_path / "bad")
    )
    assert (result.n_lines, result.n_malformed) == (13, 9)
    assert_rows_equal(result.links, [(1, 2), (3, -4), (5, 5), (1, 2)])
    assert_rows_equal(
        spark.read.json(str(tmp_path / "bad")),
        [("edges.txt", line) for line in MALFORMED_LINES],
    )


def test_special_file_names_are_preserved_for_single_and_multipart_files(
    spark, tmp_path
):
    (tmp_path / "whole +%41.txt").write_text("bad")
    archive_rows = [(name, "bad") for name in ("a b+c/%2F=é.txt", "_hidden", "007")] * 2
    files = restore_text_files(
        frame(spark, archive_rows, "file_name string, line string"), str(tmp_path)
    )
    assert_rows_equal(
        edge_files.load_edge_list(spark, files).malformed,
        [*archive_rows, ("whole +%41.txt", "bad")],
    )


def test_reload_overwrites_quarantine_and_optionally_simplifies_graph(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("1,2\n2,1\n3,3\nbad\nbad\n4,\n")
    for simple in (False, True):
        result = edge_files.load_edge_list(
            spark, f"{tmp_path}/edges.txt", quarantine=f"{tmp_path}/bad", simple=simple
        )
        assert (result.n_lines, result.n_malformed) == (6, 3)
        assert_rows_equal(
            spark.read.json(f"{tmp_path}/bad").select("line"),
            [("bad",), ("bad",), ("4,",)],
        )
    assert (result.table.rows, result.links.collect()) == (1, [(1, 2)])


def test_strict_load_fails_fast_and_reports_first_malformed_line(spark, tmp_path):
    """The file is truncated well after the malformed line, so reading further would raise a different error."""
    content = gzip.compress(
        "".join(
            f"{n},{n * n}\n" if n != 2 else "2;4\n" for n in range(200_000)
        ).encode()
    )
    (tmp_path / "edges.txt.gz").write_bytes(content[:-1000])
    with pytest.raises(
        edge_files.MalformedLineError,
        match="^a line is malformed in edges.txt.gz: '2;4'$",
    ):
        edge_files.read_edge_list(spark, str(tmp_path), strict=True)


def test_validation_classifies_every_line(spark, dirty_file):
    report_df = edge_files.validate_edge_files(
        read_numbered_lines(spark, dirty_file), "file_path"
    )
    assert_rows_equal(report_df.drop("file_path"), [(13, 4, 2, 1, 6, 1, 1, 5)])


def test_reads_named_vertices_with_custom_separator(spark, tmp_path):
    (tmp_path / "named.txt").write_text(" 1 |2\nalone\n")
    edges_df = edge_files.read_edge_list(spark, str(tmp_path), sep="|", named=True)
    assert_rows_equal(edges_df, [(-9069201126804239676, 7147015373226909384)])


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name in ("first.txt", "second.txt"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        lines = (
            read_numbered_lines(spark, str(tmp_path))
            .select("line_no", "line")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        lines, [(line_no, str(line_no)) for line_no in range(1, 2001)] * 2
    )


def test_edge_files_round_trip_and_overwrite_previous_output(spark, tmp_path):
    edge_files.write_edge_list(frame(spark, [(1, 2)]), str(tmp_path))
    edge_files.write_edge_list(frame(spark, EXTREME_ID_EDGES), str(tmp_path))
    assert sorted(read_output_lines(tmp_path, "part-*")) == sorted(
        f"{src},{dst}" for src, dst in EXTREME_ID_EDGES
    )
    assert_rows_equal(
        edge_files.read_edge_list(spark, str(tmp_path), strict=True), EXTREME_ID_EDGES
    )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, dirty_file):
    for path in (str(tmp_path), dirty_file):
        with pytest.raises(FileExistsError, match="edges.txt"):
            edge_files.write_edge_list(frame(spark, [(1, 2)]), path)
    assert read_output_lines(tmp_path, "*") == VALID_LINES + MALFORMED_LINES


def test_malformed_lines_stay_malformed_after_restore(spark, tmp_path):
    archive_df = frame(
        spark,
        [("mark.txt", "\ufeff1,2"), ("return.txt", "1,2\r")],
        "file_name string, line string",
    )
    assert (
        edge_files.load_edge_list(
            spark, restore_text_files(archive_df, str(tmp_path))
        ).n_malformed
        == 2
    )


def test_exact_profile_is_written_as_single_sorted_file(spark, tmp_path):
    rows = [(10, 1 / 3), (1, None), (2, 4e-5)]
    profile_files.write_profile(
        frame(spark, rows, "bin bigint, clustering double"), str(tmp_path), EXACT
    )
    assert read_output_lines(tmp_path, "part-*") == [
        "deg,avg(ccoef)",
        "1,NA",
        "2,4.0E-5",
        "10,0.3333333333333333",
    ]
    assert set(
        profile_files.read_profile(spark, str(tmp_path), EXACT).collect()
    ) == set(rows)


def test_estimated_profiles_are_partitioned_by_graph(spark, tmp_path):
    schema = "name string, bin bigint, clustering double, error double"
    rows = [
        (name, bin_, 0.5, 0.25) for name in ("007", "a/b = c", "") for bin_ in (3, 2)
    ]
    for profile_rows in ([("stale", 2, 0.0, 0.0)], rows):
        profile_files.write_profile(
            frame(spark, profile_rows, schema), str(tmp_path), ESTIMATE, by=["name"]
        )
    assert read_output_lines(tmp_path, "name=007/part-*") == [
        "degree,coeff,error",
        "2,0.5,0.25",
        "3,0.5,0.25",
    ]
    assert_rows_equal(
        profile_files.read_profile(spark, str(tmp_path), ESTIMATE, "name string"), rows
    )


def test_empty_output_reads_back_as_no_rows(spark, tmp_path):
    empty_df = frame(spark, [], "trial bigint, bin bigint, clustering double")
    profile_files.write_profile(empty_df, str(tmp_path), EXACT, by=["trial"])
    assert_rows_equal(
        profile_files.read_profile(spark, str(tmp_path), EXACT, "trial bigint"), []
    )
    assert_rows_equal(edge_files.read_edge_list(spark, str(tmp_path)), [])


def test_parse_profiles_keeps_last_line_per_bin_and_counts_malformed_lines(spark):
    # A synthetic corrupt profile whose header looks like a data row.
    lines = [
        "7,0.7,0.7",
        "2,0.1,0.2",
        "3, 4e-05 ,Infinity,extra",
        "warning: cut off",
        "",
        "2,NA",
        "4",
    ]
    rows = [
        (kind, line_no, line)
        for kind in (ESTIMATE, "Exact")
        for line_no, line in enumerate(lines, 1)
    ]
    profiles = profile_files.parse_profiles(
        frame(spark, rows, "kind string, line_no bigint, line string")
    )
    assert profiles.n_dropped == 2
    assert_rows_equal(
        profiles.per_bin().drop("kind"),
        [(2, None, None), (3, 4e-5, None), (4, None, None)],
    )
