import pytest

from tests.change_feed import START
from tests.helpers import TINY_EDGES, assert_rows_equal, frame
from wedgework.cli import main
from wedgework.sources.tables import EVENT_SCHEMA, SCHEMAS
from wedgework.streaming.change_feed import WedgesPerBinStream


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and returns each stdout line split on whitespace."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return [line.split() for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def edge_file(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("from,to\n" + "".join(f"{src}, {dst}\n" for src, dst in TINY_EDGES))
    return path


def test_estimate_prints_bins_then_totals(run, edge_file):
    counts, _, first_bin, second_bin, *totals = run("estimate", edge_file)
    assert counts[-1] == "1"
    assert (first_bin[:5], second_bin[:5]) == (
        ["2", "4", "4", "0.5", "1"],
        ["3", "3", "3", "0.3333333333", "1"],
    )
    assert [line[-1] for line in totals] == ["7", "0.4285714286", "1", "1"]


def test_strict_mode_fails_on_malformed_line(spark, capsys, edge_file):
    assert main(["estimate", str(edge_file), "--strict"]) == 1
    assert "'from,to'" in capsys.readouterr().err


def test_validate(run, edge_file):
    assert run("validate", edge_file)[1][1:] == ["8", "7", "0", "0", "1", "0", "0", "1"]


def test_exact_counts_triangles_in_generated_graph(run, tmp_path):
    run("generate", "full", 6, tmp_path / "edges")
    assert run("exact", tmp_path / "edges", tmp_path / "profile")[-1] == [
        "triangles:",
        "20",
    ]
    (profile_file,) = (tmp_path / "profile").glob("part-*")
    assert profile_file.read_text() == "deg,avg(ccoef)\n5,1.0\n"


def test_sweep(run):
    assert run("sweep", 1, 4, "--edge-prob", 1)[1:] == [
        "0 1 0 0 0 0.0".split(),
        "1 4 6 12 4 4.0".split(),
    ]


def test_default_job_computes_copurchase_profile(spark, run, tmp_path):
    frame(spark, [(1, 1), (1, 2), (1, 3)], SCHEMAS["lineitem"]).write.parquet(
        str(tmp_path / "lineitem.parquet")
    )
    assert run(tmp_path)[1][:5] == ["2", "3", "3", "1.0", "1.0"]


def test_compare_reads_profiles_from_accuracy_check(spark, run, tmp_path):
    graphs_dir, results_dir, plot_dir = (
        tmp_path / name for name in ("graphs", "results", "plot")
    )
    frame(
        spark, [(7, "tiny", *edge) for edge in TINY_EDGES], SCHEMAS["trial_edges"]
    ).write.parquet(str(graphs_dir))
    assert run("check", graphs_dir, results_dir)[1] == [
        "tiny",
        "1",
        "2",
        "0",
        "0",
        "None",
        "0.0",
        "None",
    ]
    assert spark.read.text(
        f"{results_dir}/edges/trial_id=7/family=tiny"
    ).count() == len(TINY_EDGES)

    run(
        "compare",
        results_dir / "exact",
        results_dir / "estimate",
        plot_dir,
        "--keys",
        "trial_id bigint, family string",
    )
    plot_df = spark.read.csv(str(plot_dir), header=True).select("kind", "bin")
    assert_rows_equal(
        plot_df,
        [("exact", "1"), *((kind, b) for kind in ("exact", "estimate") for b in "23")],
    )


def test_estimate_exact_and_compare_on_single_file(run, tmp_path, edge_file):
    run("estimate", edge_file, "--profile", tmp_path / "estimate")
    run("exact", edge_file, tmp_path / "exact")
    header, degree_one_bin, *bins = run(
        "compare", tmp_path / "exact", tmp_path / "estimate", tmp_path / "plot"
    )
    assert (header, degree_one_bin) == (
        ["bin", "estimate", "error", "exact", "covered"],
        ["1", *["None"] * 4],
    )
    assert [(row[0], row[1] == row[3], row[4]) for row in bins] == [
        ("2", True, "True"),
        ("3", True, "True"),
    ]


def test_saved_models_score_unseen_graph(spark, run, tmp_path, edge_file):
    unseen_edges_file, pairs_file, future_edges_file, labels_dir, output_dir = (
        tmp_path / name for name in ("second", "pairs", "later", "labels", "out")
    )
    unseen_edges_file.write_text(
        "".join(f"{src + 10},{dst + 10}\n" for src, dst in TINY_EDGES)
    )
    pairs_file.write_text("1,3\n1,4\n1,7\n3,7\n11,13\n11,17\n")
    future_edges_file.write_text("3,1\n1,4\n")
    frame(
        spark, [(v, v > 5) for v in range(1, 9)], "id bigint, label boolean"
    ).write.parquet(str(labels_dir))

    def train_and_score(model_type, common_args=(), train_args=()):
        run(
            "train",
            model_type,
            edge_file,
            tmp_path / model_type,
            *common_args,
            *train_args,
        )
        run(
            "score",
            model_type,
            unseen_edges_file,
            tmp_path / model_type,
            output_dir,
            *common_args,
        )
        return spark.read.parquet(str(output_dir))

    assert_rows_equal(
        train_and_score("spam", train_args=["--labels", labels_dir])
        .where("id = 13 AND score < 0.5")
        .select("degree"),
        [(2,)],
    )
    closure_df = train_and_score(
        "closure", ["--pairs", pairs_file], ["--later", future_edges_file]
    )
    assert closure_df.orderBy(closure_df.score.desc()).first()[:2] == (11, 13)
    roles = {row.id: row.role for row in train_and_score("roles").collect()}
    assert roles[15] == roles[16] != roles[13] == roles[14]


def test_merge_and_stream_apply_events_to_loaded_graph(spark, run, tmp_path, edge_file):
    store_dir, batch_dir, stream_dir = (
        tmp_path / name for name in ("store", "batch", "inbox")
    )
    frame(spark, [(1, START, START, "remove", 2, 1)], EVENT_SCHEMA).write.parquet(
        str(batch_dir)
    )
    frame(spark, [(2, START, START, "add", 8, 6)], EVENT_SCHEMA).write.parquet(
        str(stream_dir)
    )
    run("load", edge_file, store_dir)
    assert run("merge", batch_dir, store_dir, "monday") == [["version:", "1"]]
    run("stream", "wedges-per-bin", stream_dir, store_dir)
    assert_rows_equal(
        WedgesPerBinStream(spark, str(store_dir)).result(), [(1, 2, 0), (2, 6, 6)]
    )
