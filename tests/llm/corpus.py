"""Small test corpora. All text is synthetic."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "\ufeffÉcole ÉCOLE Straße İstanbul ΣΑΣ\u00a0non-breaking\u2028separator",
    "tab\tvertical\x0bfeed\x0creturn\r\nnul\x00end \x1c \x85 ",
    "漢字かな交じり文。🙂🙂 e\u0301 ▁marked▁ ①",
    "   leading and trailing   ",
]


def generate_prose(seed, num_words, words_per_line=40):
    """Generate sentences of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(text, count, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), count):
        words[i] += f"x{seed}"
    return " ".join(words)


def documents(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ],
    )


def collect_sorted(df, key="doc_id"):
    return df.toArrow().sort_by(key).to_pylist()


def min_component_ids(num_nodes, has_edge):
    """Label nodes 0 to ``num_nodes - 1`` with the smallest ID in their connected component, checking all pairs."""
    labels = list(range(num_nodes))
    for a in range(num_nodes):
        for b in range(a):
            if labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels
