"""In-memory input tables and cached intermediate results shared by the reference queries."""

import math
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import rules
from tests.brute_force.rules import group


def message_key(row):
    return row["channel_id"], row["message_id"]


def channel_name(row):
    return row["channel_title"] or str(row["channel_id"])


def span(rows):
    timestamps = [row["ts"] for row in rows]
    return dict(
        first_seen=min(timestamps, default=None),
        last_seen=max(timestamps, default=None),
    )


def reach(rows):
    return dict(messages=len(rows), channels=len({row["channel_id"] for row in rows}))


class ReferenceContext:
    def __init__(self, folder):
        self.folder = str(folder)
        self._tables = {}

    def table(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._tables[name]

    @property
    def raw(self):
        return self.table("raw_messages")

    @property
    def stored(self):
        return self.table("stored_messages")

    @cached_property
    def keywords(self):
        return {
            row["keyword"].lower()
            for row in self.table("watch_keywords")
            if row["keyword"] is not None
        }

    @cached_property
    def stop_words(self):
        return {row["word"] for row in self.table("stop_words")}

    @cached_property
    def base(self):
        return rules.Lexicon(self.table("lexicon"), security=False)

    @cached_property
    def security(self):
        return rules.Lexicon(self.table("lexicon"), security=True)

    def keywords_in(self, row):
        return {
            word
            for word in self.keywords
            if row["text"] and word in row["text"].lower()
        }

    def matches(self, rows):
        return [row for row in rows if self.keywords_in(row)]

    @cached_property
    def latest(self):
        versions = group(self.raw, message_key).values()
        return [max(rows, key=lambda row: row["fetched_at"]) for rows in versions]

    @cached_property
    def by_handle(self):
        return dict(group(self.latest, lambda row: row["channel"].lower()))

    def newest(self, limit):
        for rows in group(self.latest, lambda row: row["channel_id"]).values():
            rows.sort(key=lambda row: (row["ts"], row["message_id"]), reverse=True)
            yield from (
                row | {"recency": rank} for rank, row in enumerate(rows[:limit], 1)
            )

    @cached_property
    def kept(self):
        return group(
            self.matches(self.newest(1000)), lambda row: row["channel"].lower()
        )

    @cached_property
    def seeds(self):
        return {
            rules.extract_link_handle(row["link"])
            for row in self.table("initial_links")
        } - {None}

    @cached_property
    def discovered(self):
        """Map each discovered handle to its crawl depth and source channel title."""
        visited = dict.fromkeys(self.seeds, (0, None))
        for depth in (0, 1):
            rows = [
                row
                for handle, (level, _) in visited.items()
                if level == depth
                for row in self.kept[handle]
            ]
            for row in sorted(
                rows, key=lambda row: (row["ts"], *message_key(row)), reverse=True
            ):
                for handle in rules.mentions(row["text"]):
                    visited.setdefault(handle, (depth + 1, channel_name(row)))
        return visited

    @cached_property
    def batch_records(self):
        files = self.table("batch_files")
        return [
            record | {"file_id": file["file_id"]}
            for file in files
            for record in rules.parse_csv_records(file["content"])
        ]

    @staticmethod
    def with_dates(records):
        parsed = (
            record | {"ts": rules.parse_stored_timestamp(record["date_text"])}
            for record in records
        )
        return [record for record in parsed if record["ts"]]

    @cached_property
    def dated(self):
        return self.with_dates(self.stored)

    def clean(self, records):
        for record in self.with_dates(records):
            compound = self.base.compound(record["message"])
            yield record | dict(
                channel_name=record["channel_name"] and record["channel_name"].lower(),
                compound=compound,
                threat_level=rules.classify_analysis_level(compound),
                lists=rules.extract_analysis_iocs(record["message"]),
            )

    @cached_property
    def cleaned(self):
        return list(self.clean(self.stored))

    @cached_property
    def space(self):
        return VectorSpace(
            {row["row_id"]: row["message"] for row in self.dated}, self.stop_words
        )


class VectorSpace:
    """Dense TF-IDF vectors keyed by document ID, with all-pairs cosine similarity."""

    def __init__(self, texts, stop_words):
        self.ids = sorted(texts)
        documents = [
            Counter(t for t in rules.terms(texts[id_]) if t not in stop_words)
            for id_ in self.ids
        ]
        self.totals = Counter(
            term for document in documents for term in document.elements()
        )
        self.doc_counts = Counter(term for document in documents for term in document)
        self.terms = sorted(self.totals, key=lambda term: (-self.totals[term], term))[
            :1000
        ]
        self.idf = {
            t: math.log((1 + len(texts)) / (1 + self.doc_counts[t])) + 1
            for t in self.terms
        }
        self.column = {term: index for index, term in enumerate(self.terms)}
        self.counts = {id_: self.count(texts[id_]) for id_ in self.ids}
        self.vectors = {id_: self.vector(counts) for id_, counts in self.counts.items()}
        self.matrix = np.array(list(self.vectors.values())).reshape(
            len(texts), len(self.terms)
        )

    def count(self, text):
        return Counter(term for term in rules.terms(text) if term in self.idf)

    def vector(self, counts):
        weights = np.zeros(len(self.terms))
        for term, count in counts.items():
            weights[self.column[term]] = count * self.idf[term]
        return weights / (np.linalg.norm(weights) or 1)

    @cached_property
    def neighbours(self):
        """Map each ID to the IDs within the DBSCAN radius, including itself."""
        is_zero_vector = ~self.matrix.any(axis=1)
        adjacency = (self.matrix @ self.matrix.T >= 0.955) | np.outer(
            is_zero_vector, is_zero_vector
        )
        return {
            id_: [self.ids[index] for index in np.flatnonzero(row)]
            for id_, row in zip(self.ids, adjacency)
        }

    def clusters(self, min_points):
        core_ids = {
            id_
            for id_, neighbours in self.neighbours.items()
            if len(neighbours) >= min_points
        }
        edges = [(a, b) for a in core_ids for b in self.neighbours[a] if b in core_ids]
        roots = {
            id_: min(members)
            for id_, members in rules.components(core_ids, edges).items()
        }
        labels = {id_: label for label, id_ in enumerate(sorted(set(roots.values())))}
        return {
            id_: min(
                (labels[roots[other]] for other in neighbours if other in core_ids),
                default=-1,
            )
            for id_, neighbours in self.neighbours.items()
        }
