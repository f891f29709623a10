"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re
from itertools import combinations

from pyspark.sql import GroupedData

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Internal and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "digest",
    "node",
    "copies",
    "group",
    "key",
    "doc",
    "rest",
    "spans",
    "weight",
    "chosen",
    "stretches",
    "toxic",
    "severity",
    "n_tokens",
    "lead",
    "start",
    "rank",
    "head",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "One two",
    "one  TWO",
    "İstanbul ΟΔΟΣ straße é 😀 漢字漢字",
    "a\0b  no break\x1c\x85 end ",
    "it's 'tis we'll 3.14, 1,000! <|endoftext|> a<|endoftext|>b\n\n  \n x",
    "-" * 700,
]


def generate_text(rng, words, vocab_size=400):
    stop_words = ["the", "of", "and", "is", "a"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else f"wörd{rng.randrange(vocab_size)}"
        )
        for _ in range(words)
    )


def edited(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_texts_with_duplicates(seed=0):
    """Generate edge cases, a very long text, a shared passage, and exact and near duplicates."""
    rng = random.Random(seed)
    passage = generate_text(rng, 30)
    frequent_text = generate_text(rng, 90)
    long_text = generate_text(rng, 30_000, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        edited(rng, long_text, 200),
        *[frequent_text] * 80,
    ]
    texts += [edited(rng, frequent_text, rng.randrange(1, 4)) for _ in range(150)]
    texts += [
        f"{generate_text(rng, rng.randrange(12))} {passage} {generate_text(rng, 4)}"
        for _ in range(150)
    ]
    for _ in range(40):
        text = generate_text(rng, rng.randrange(3, 120))
        for _ in range(rng.randrange(1, 6)):
            texts.append(text)
            text = edited(rng, text, rng.randrange(3))
    rng.shuffle(texts)
    return {7 * index - 50: text for index, text in enumerate(texts)}


def documents(spark, texts, partitions=2):
    """Build a documents DataFrame, plus conflicting columns, from a dict or (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(partitions)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_shingles(text, size=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def similar_pairs(sets, min_jaccard_pct=75):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= min_jaccard_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_connected_components(ids, edges):
    """Map each node to (smallest ID in its connected component, node degree)."""
    parent = {node: node for node in ids}
    degrees = dict.fromkeys(ids, 0)

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: (find_root(node), degrees[node]) for node in ids}


def find_repeated_spans(texts, size=50):
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data, spans[doc_id] = (texts[doc_id] or "").encode(), []
        windows = [data[start : start + size] for start in range(len(data) - size + 1)]
        for start, window in enumerate(windows):
            if window in seen:
                should_merge = spans[doc_id] and spans[doc_id][-1][1] >= start
                spans[doc_id].append(
                    (spans[doc_id].pop()[0] if should_merge else start, start + size)
                )
        seen.update(windows)
    return spans


def capture_group_sizes(monkeypatch):
    """Record the number of packed entries per applyInArrow group for inputs with a key column."""
    sizes = []
    original_apply = GroupedData.applyInArrow

    def measure_and_apply(grouped, *args):
        if "key" in grouped._df.columns:
            counts_df = grouped._df.selectExpr("group", "length(doc) DIV 8 AS entries")
            sizes.extend(
                size for _, size in counts_df.groupBy("group").sum("entries").collect()
            )
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", measure_and_apply)
    return sizes


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
