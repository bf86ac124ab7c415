import random
from itertools import combinations

import pytest

from tests.helpers import assert_rows_equal, frame, make_graph
from wedgework import Graph
from wedgework.models import link_formation, roles, spam
from wedgework.models.logistic import LogisticModel, EvaluationMetrics

GROUPS = [range(start, start + 6) for start in range(0, 240, 6)]
SPAMMERS = range(-40, 0)
LABELS_SCHEMA = "id bigint, label boolean"


@pytest.fixture(scope="module")
def graph(spark):
    """Return a graph of cliques, each missing the edge between its first two vertices, plus spammers with random edges."""
    rng = random.Random(0)
    edges = [pair for group in GROUPS for pair in list(combinations(group, 2))[1:]]
    return make_graph(
        spark,
        edges
        + [
            (spammer, target)
            for spammer in SPAMMERS
            for target in rng.sample(range(240), 6)
        ],
    )


def test_holdout_labels_only_affect_evaluation_metrics(spark, graph, tmp_path):
    true_labels = [(vertex, vertex < 0) for vertex in range(-40, 200)] + [
        (200, None),
        (999, True),
    ]
    flipped_labels = [
        (vertex, not label if vertex % 5 == 0 else label)
        for vertex, label in true_labels
    ]
    baseline_run, flipped_run = (
        spam.train_spam_model(graph, frame(spark, rows, LABELS_SCHEMA))
        for rows in (true_labels, flipped_labels)
    )
    assert baseline_run.model == flipped_run.model
    assert baseline_run.quality.auc > 0.95 and flipped_run.quality.auc < 0.05

    baseline_run.save(str(tmp_path))
    assert EvaluationMetrics.load(spark, f"{tmp_path}/quality") == baseline_run.quality
    loaded_model = LogisticModel.load(spark, f"{tmp_path}/model")
    assert_rows_equal(
        spam.score_vertices(graph, loaded_model),
        baseline_run.scored.select("id", "score").collect(),
    )


def test_single_class_labels_fall_back_to_smoothed_base_rate(spark, graph):
    result = spam.train_spam_model(
        graph, frame(spark, [(1, False), (2, False)], LABELS_SCHEMA)
    )
    assert_rows_equal(result.scored.select("score").distinct(), [(0.25,)])
    assert result.quality == EvaluationMetrics(0, None, None, None)


def test_model_fits_with_constant_features_and_two_examples(spark):
    result = spam.train_spam_model(
        make_graph(spark, [(1, 2), (1, 3)]),
        frame(spark, [(1, True), (2, False)], LABELS_SCHEMA),
    )
    scores = {row.id: row.score for row in result.scored.collect()}
    assert 0 <= scores[2] == scores[3] < 0.5 < scores[1] <= 1


def test_closure_model_predicts_edges_for_pairs_with_common_neighbors(spark, graph):
    positive_pairs = [(group[0], group[1]) for group in GROUPS]
    negative_pairs = [(group[0], group[0] + 7) for group in GROUPS] + [(998, 999)]
    pairs_df = frame(spark, positive_pairs + negative_pairs + [(0, 2)])
    result = link_formation.train_closure_model(
        graph, pairs_df, frame(spark, positive_pairs)
    )
    assert result.quality.auc == 1
    scores = link_formation.score_pairs(graph, pairs_df, result.model).collect()
    assert_rows_equal(
        [(s, d, score > 0.5) for s, d, score in scores],
        [(*p, p in positive_pairs) for p in positive_pairs + negative_pairs],
    )


def test_closure_scores_are_deterministic_and_independent_of_holdout_labels(
    spark, graph
):
    positive_pairs = [(group[0], group[1]) for group in GROUPS]
    pairs = positive_pairs + [(group[0], group[0] + 7) for group in GROUPS]
    flipped_positives = [
        pair for pair in pairs if (pair in positive_pairs) != (pair[1] % 5 == 0)
    ]
    baseline_run = link_formation.train_closure_model(
        graph, frame(spark, pairs), frame(spark, positive_pairs)
    )
    flipped_run = link_formation.train_closure_model(
        graph, frame(spark, pairs[::-1]).repartition(5), frame(spark, flipped_positives)
    )
    assert set(baseline_run.scored.drop("label").collect()) == set(
        flipped_run.scored.drop("label").collect()
    )
    assert (baseline_run.quality.auc, flipped_run.quality.auc) == (1, 0)


def test_learn_roles_is_deterministic(graph):
    repartitioned_graph = Graph.from_edges(graph.edges.repartition(5))
    (model, vertices_df), (other_model, other_vertices_df) = map(
        roles.learn_roles, (graph, repartitioned_graph)
    )
    assert model == other_model and set(vertices_df.collect()) == set(
        other_vertices_df.collect()
    )


def test_learn_roles_raises_when_not_converged(graph, monkeypatch):
    monkeypatch.setattr(roles, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        roles.learn_roles(graph, n_starts=1)


def test_learn_roles_with_fewer_distinct_points_than_roles(spark, tmp_path):
    model, vertices_df = roles.learn_roles(make_graph(spark, [(1, 2), (2, 3), (4, 5)]))
    assert_rows_equal(
        vertices_df.select("id", "role"), [(1, 0), (2, 1), (3, 0), (4, 0), (5, 0)]
    )
    model.save(spark, str(tmp_path))
    assert roles.RoleModel.load(spark, str(tmp_path)) == model


def test_empty_graph_has_no_roles(spark):
    assert_rows_equal(roles.learn_roles(make_graph(spark, []))[1], [])
