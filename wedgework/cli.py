"""The command line: ``python -m wedgework <job> ...``, or the same through ``spark-submit``."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wedgework.incremental.edge_store import EdgeStore
from wedgework.operators.comparison import sampled_coverage_summary
from wedgework.operators.four_vertices import four_vertex_census
from wedgework.operators.graph import Graph
from wedgework.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED
from wedgework.plans import accuracy, imitation, learning, maintenance, reports, trials
from wedgework.session import session_builder
from wedgework.sources import edge_files, generators
from wedgework.sources.tables import EVENT_SCHEMA, SCHEMAS, TRIAL_KEYS, read_table
from wedgework.sources.text_lines import read_numbered_lines
from wedgework.storage.folders import get_overwrite_writer
from wedgework.streaming.change_feed import (
    DailyClusteringStream,
    VertexTriangleStream,
    WedgesPerBinStream,
)
from wedgework.streaming.file_ingest import EdgeFileStream
from wedgework.streaming.sampled_edges import SampledTriangleStream

DEFAULT_JOB = "copurchase"

STREAMS = {
    "edge-files": EdgeFileStream,
    "wedges-per-bin": WedgesPerBinStream,
    "vertex-triangles": VertexTriangleStream,
    "daily-clustering": DailyClusteringStream,
    "triangle-estimate": SampledTriangleStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status. Without a job name, the co-purchase profile is run."""
    parser, job_names = _build_parser()
    words = list(sys.argv[1:] if argv is None else argv)
    if words and words[0] not in (*job_names, "-h", "--help"):
        words.insert(0, DEFAULT_JOB)
    args = parser.parse_args(words)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        args.run(spark, args)
    except (edge_files.MalformedLineError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def copurchase(spark: SparkSession, args: Namespace) -> None:
    """Estimate the clustering profile of parts bought together (the default job)."""
    lines = read_table(spark, args.data_dir, "lineitem")
    profile = reports.basket_clustering_profile(
        lines, "l_orderkey", "l_partkey", args.budget, args.seed
    )
    _print_rows(profile, "bin")


def estimate(spark: SparkSession, args: Namespace) -> None:
    """Estimate clustering and triangles of edge files, per degree bin and in total."""
    options = _get_load_options(args)
    reports.estimate_edge_files(
        spark, args.edges, args.profile, budget=args.budget, seed=args.seed, **options
    )


def exact(spark: SparkSession, args: Namespace) -> None:
    """Count clustering and triangles of edge files exactly, and write the profile as CSV."""
    reports.count_edge_files(spark, args.edges, args.profile, **_get_load_options(args))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Tell for each edge file whether a strict load would pass."""
    _print_rows(
        edge_files.validate_edge_files(
            read_numbered_lines(spark, args.edges), "file_path"
        ),
        "file_path",
    )


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write a synthetic graph as edge files."""
    request = generators.graph_request(
        spark, args.family, args.vertices, args.edge_prob, args.edges_per_step
    )
    edge_files.write_edge_list(
        generators.generate_graphs(request, args.seed), args.output
    )


def describe(spark: SparkSession, args: Namespace) -> None:
    """Save the number of vertices and their mean clustering for each degree of edge files."""
    imitation.save_degree_profile(_load_graph(spark, args), args.profile)


def imitate(spark: SparkSession, args: Namespace) -> None:
    """Write a random graph with the degrees and the clustering that describe saved, as edge files."""
    imitation.imitate(spark, args.profile, args.output, args.seed)


def census(spark: SparkSession, args: Namespace) -> None:
    """Count the connected patterns on four vertices in edge files."""
    _print_rows(four_vertex_census(_load_graph(spark, args)), "pattern")


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Count the triangles of uniform random graphs of several sizes, by sampling and exactly."""
    requests = (
        generators.graph_request(
            spark, "erdos_renyi", size, args.edge_prob, spec_id=number
        )
        for number, size in enumerate(args.sizes)
    )
    specs = reduce(DataFrame.unionByName, requests)
    _print_rows(
        accuracy.random_graph_size_sweep(specs, args.budget, args.seed), "spec_id"
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Check the estimator's error bars on a table of test graphs, and write all profiles."""
    graphs = Graph.from_links(
        spark.read.schema(SCHEMAS["trial_edges"]).parquet(args.graphs), by=TRIAL_KEYS
    )
    checked = accuracy.accuracy_run(graphs, args.results, args.budget, args.seed)
    _print_rows(sampled_coverage_summary(checked, "family", "trial_id"), "family")


def trial(spark: SparkSession, args: Namespace) -> None:
    """Check the estimator's error bars on one generated graph of each family, and write all profiles."""
    options = {"budget": args.budget, "seed": args.seed, "graph_seed": args.graph_seed}
    trials.run_trial(spark, args.vertices, args.results, **options)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare exact and estimated profile files bin by bin, and stack them into one CSV table for plotting."""
    _print_rows(
        accuracy.compare_profile_files(
            spark, args.exact, args.estimate, args.output, args.keys
        ),
        "bin",
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model of spam, wedge closure or roles to edge files, and save it."""
    graph = _load_graph(spark, args)
    if args.kind == "spam":
        labels = spark.read.schema("id bigint, label boolean").parquet(args.labels)
        print(learning.train_spam(graph, labels, args.model).quality)
    elif args.kind == "closure":
        pairs, later = (
            _read_extra_edges(spark, args, path) for path in (args.pairs, args.later)
        )
        print(learning.train_closure(graph, pairs, later, args.model).quality)
    else:
        learning.train_roles(graph, args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to any edge files, and write the result as Parquet."""
    graph = _load_graph(spark, args)
    if args.kind == "closure":
        scores = learning.score_closure(
            graph, _read_extra_edges(spark, args, args.pairs), args.model
        )
    else:
        scores = (learning.score_spam if args.kind == "spam" else learning.score_roles)(
            graph, args.model
        )
    get_overwrite_writer(scores, args.output).parquet(args.output)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load edge files into a stored graph that change events can be merged or streamed into."""
    maintenance.store_graph(
        edge_files.read_edge_list(spark, args.edges, **_get_load_options(args)),
        args.store,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of change events into a stored graph."""
    events = spark.read.schema(EVENT_SCHEMA).parquet(args.events)
    version = maintenance.merge_batch(EdgeStore(spark, args.store), events, args.name)
    print(f"version: {version}")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep stored measures current while files arrive in a folder."""
    job = STREAMS[args.measure](spark, args.store)
    job.start(args.inbox, args.files_per_batch, args.interval).awaitTermination()


def _build_parser() -> tuple[ArgumentParser, list[str]]:
    sampling = ArgumentParser(add_help=False)
    sampling.add_argument(
        "--budget",
        type=int,
        default=DEFAULT_BUDGET,
        help="wedges to draw per degree bin",
    )
    sampling.add_argument("--seed", type=int, default=DEFAULT_SEED)

    loading = ArgumentParser(add_help=False)
    loading.add_argument(
        "edges", help="a file, folder or glob of headerless id,id lines"
    )
    loading.add_argument("--sep", default=",", help="the field separator")
    loading.add_argument(
        "--named",
        action="store_true",
        help="the fields are names, to be hashed into ids",
    )
    loading.add_argument(
        "--strict", action="store_true", help="stop at the first malformed line"
    )
    loading.add_argument("--quarantine", help="a folder for the malformed lines")

    parser = ArgumentParser(
        prog="wedgework", description="Triangle and clustering analytics on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        command = jobs.add_parser(
            run.__name__, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    job(copurchase, sampling).add_argument(
        "data_dir", help="the folder that holds lineitem.parquet"
    )
    job(estimate, loading, sampling).add_argument(
        "--profile", help="a folder to write the profile to"
    )
    job(exact, loading).add_argument(
        "profile", help="the folder to write the profile to"
    )
    job(census, loading)
    job(validate).add_argument(
        "edges", help="a file, folder or glob of headerless id,id lines"
    )
    job(load, loading).add_argument("store", help="the folder of the stored graph")

    command = job(generate)
    command.add_argument("family", choices=generators.FAMILIES)
    command.add_argument("vertices", type=int)
    command.add_argument("output", help="the folder to write the edge files to")
    command.add_argument(
        "--edge-prob",
        type=float,
        default=0.1,
        help="also the burning probability of a forest fire",
    )
    command.add_argument("--edges-per-step", type=int, default=3)
    command.add_argument("--seed", type=int, default=generators.GENERATOR_SEED)

    job(describe, loading).add_argument(
        "profile", help="the folder to write the degree profile to"
    )
    command = job(imitate)
    command.add_argument("profile", help="the folder of a degree profile")
    command.add_argument("output", help="the folder to write the edge files to")
    command.add_argument("--seed", type=int, default=generators.GENERATOR_SEED)

    command = job(sweep, sampling)
    command.add_argument("sizes", type=int, nargs="+", help="the numbers of vertices")
    command.add_argument("--edge-prob", type=float, default=0.1)

    command = job(check, sampling)
    command.add_argument("graphs", help="a Parquet table of trial_id, family, src, dst")
    command.add_argument("results", help="the folder to write edges and profiles to")

    command = job(trial, sampling)
    command.add_argument("vertices", type=int, help="the size of the graphs")
    command.add_argument("results", help="the folder to write edges and profiles to")
    command.add_argument("--graph-seed", type=int, default=generators.GENERATOR_SEED)

    _add_model_subparsers(job(train), job(score), loading)

    command = job(compare)
    command.add_argument("exact", help="the exact profile files")
    command.add_argument("estimate", help="the estimated profile files")
    command.add_argument("output", help="the folder to write the stacked table to")
    command.add_argument(
        "--keys",
        default="",
        help="columns in the folder names, as in 'trial_id bigint'",
    )

    command = job(merge)
    command.add_argument("events", help="a Parquet table of change events")
    command.add_argument("store", help="the folder of the stored graph")
    command.add_argument(
        "name", help="the batch's name, under which its rejected events are kept"
    )

    command = job(stream)
    command.add_argument("measure", choices=STREAMS)
    command.add_argument("inbox", help="the folder that files arrive in")
    command.add_argument("store", help="the folder of the tables and the checkpoint")
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--interval", help="as in '1 minute'; without it the stream ends once caught up"
    )
    return parser, list(jobs.choices)


def _add_model_subparsers(
    training: ArgumentParser, scoring: ArgumentParser, loading: ArgumentParser
) -> None:
    jobs = [
        command.add_subparsers(dest="kind", required=True)
        for command in (training, scoring)
    ]
    for kind in ("spam", "closure", "roles"):
        trainer, scorer = (job.add_parser(kind, parents=[loading]) for job in jobs)
        for command in (trainer, scorer):
            command.add_argument("model", help="the folder of the model")
            if kind == "closure":
                command.add_argument(
                    "--pairs",
                    required=True,
                    help="edge files of the pairs that may get linked",
                )
        scorer.add_argument("output", help="the folder to write the result to")
        if kind == "spam":
            trainer.add_argument(
                "--labels",
                required=True,
                help="a Parquet table of id and label, true for spam",
            )
        elif kind == "closure":
            trainer.add_argument(
                "--later", required=True, help="edge files of the links that came later"
            )


def _load_graph(spark: SparkSession, args: Namespace) -> Graph:
    return Graph(
        edge_files.load_edge_list(
            spark, args.edges, simple=True, **_get_load_options(args)
        ).table
    )


def _read_extra_edges(spark: SparkSession, args: Namespace, path: str) -> DataFrame:
    return edge_files.read_edge_list(
        spark, path, sep=args.sep, named=args.named, strict=args.strict
    )


def _get_load_options(args: Namespace) -> dict[str, str | bool | None]:
    return {
        name: getattr(args, name) for name in ("sep", "named", "strict", "quarantine")
    }


def _print_rows(summary: DataFrame, order: str) -> None:
    """Print tab-separated rows, fetching one partition at a time."""
    print(*summary.columns, sep="\t")
    for row in summary.orderBy(order).toLocalIterator():
        print(*row, sep="\t")
