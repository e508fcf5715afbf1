"""Small synthetic corpora, and edge-case texts that every operator must handle."""

import random

from almoner.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi ren tas vu pel dor né ßi за ou th ing er an".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\n\n",
    "one two",
    "日本語のテキスト",
    "🙂 🙂",
    "nul\x00byte",
    "12 34",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with random words replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def make_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def find_connected_components(ids, edges):
    """Map each id to the lowest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in ids}
