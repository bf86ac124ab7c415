"""Small test corpora. All texts are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.helpers import LONG_MAX, LONG_MIN, frame

CORPUS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc node label key mask block cell cut spans seed share ids chunk score matches labels scan verdict count "
    "doc_rank doc_digest content_a repeat part offset shard start n_tokens probability n_links component_id a.b "
    "holder digest witness serial place segment signature rank audit topic profile sketch"
).split()


def make_random_text(seed, n_words):
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def replace_word(text, position, word):
    words = text.split(" ")
    words[position] = word
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "One"),
    (904, "two WORDS"),
    (905, "naïve Ünïcödé\u00a0text 😀 漢字 \x00 \x1c end\r\n"),
    (906, "a row that comes twice"),
    (906, "a row that comes twice"),
    (907, "one id"),
    (907, "for two texts"),
    (None, "no id at all"),
    (None, None),
    (LONG_MIN, "the least id"),
    (LONG_MAX, "the greatest id"),
    (908, make_random_text("very long", 40_000)),
]


def make_corpus(spark, rows, schema=CORPUS_SCHEMA):
    """Build a multi-partition DataFrame from the rows, with extra columns to expose name collisions."""
    df = frame(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def min_component_ids(ids, links):
    """Return the smallest non-null id in each row's connected component. ``links`` are pairs of row indices."""
    neighbours = defaultdict(set)
    for src, dst in links:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    min_ids = {}
    for row in range(len(ids)):
        if row not in min_ids:
            component, frontier = set(), {row}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for member in frontier for neighbour in neighbours[member]
                } - component
            min_ids |= dict.fromkeys(
                component,
                min((ids[i] for i in component if ids[i] is not None), default=None),
            )
    return [min_ids[row] for row in range(len(ids))]
