"""Small synthetic test corpora, generated from random syllables."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ei ung ber ü keit ver ß zu ch".split(),
    "cc": "que ción os ña ll do ía mi rr as".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index in ``texts`` as its ``doc_id``."""
    return create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while active_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in active_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
