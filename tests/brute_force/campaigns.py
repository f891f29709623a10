"""Reference implementations for TF-IDF vectors and clustering, using all-pairs comparison."""

from collections import Counter

import numpy as np

from tests.brute_force.rules import group, select_fields
from tests.brute_force.world import VectorSpace, span


def tfidf_vocabulary(context):
    space = context.space
    for term in space.terms:
        yield dict(
            term=term,
            total_count=space.totals[term],
            doc_count=space.doc_counts[term],
            idf=space.idf[term],
        )


def tfidf_weights(context):
    space = context.space
    for row_id, counts in space.counts.items():
        for term, count in counts.items():
            yield dict(
                row_id=row_id,
                term=term,
                term_count=count,
                weight=space.vectors[row_id][space.column[term]],
            )


def similar_message_pairs(context):
    space = context.space
    ids_by_term_counts = group(
        space.ids, lambda row_id: frozenset(space.counts[row_id].items())
    )
    copy_counts = {
        ids[0]: len(ids) for counts, ids in ids_by_term_counts.items() if counts
    }
    for a in copy_counts:
        for b in space.neighbours[a]:
            if a < b and b in copy_counts:
                cosine = space.vectors[a] @ space.vectors[b]
                yield dict(
                    row_a=a,
                    row_b=b,
                    cosine=cosine,
                    copies_a=copy_counts[a],
                    copies_b=copy_counts[b],
                )


def cluster_messages(context):
    for row_id, cluster in context.space.clusters(2).items():
        yield dict(row_id=row_id, cluster=cluster, is_noise=cluster < 0)


def _get_cluster_members(context):
    return group(context.space.ids, context.space.clusters(2).get)


def cluster_sizes(context):
    members = _get_cluster_members(context)
    largest = min(
        set(members) - {-1},
        key=lambda cluster: (-len(members[cluster]), cluster),
        default=None,
    )
    for cluster, ids in members.items():
        yield dict(
            cluster=cluster,
            messages=len(ids),
            share=len(ids) / len(context.dated),
            is_noise=cluster < 0,
            is_blank=cluster >= 0 and not context.space.counts[ids[0]],
            is_largest=cluster == largest,
        )


def campaign_profiles(context):
    rows_by_id = {row["row_id"]: row for row in context.cleaned}
    for cluster, ids in _get_cluster_members(context).items():
        term_counts = Counter(
            term for row_id in ids for term in context.space.counts[row_id].elements()
        )
        rows = sorted(
            (rows_by_id[row_id] for row_id in ids),
            key=lambda row: (row["ts"], row["row_id"]),
        )
        if cluster >= 0 and term_counts:
            yield span(rows) | dict(
                cluster=cluster,
                messages=len(rows),
                channels=len({row["channel_name"] for row in rows} - {None}),
                first_row_id=rows[0]["row_id"],
                first_channel=rows[0]["channel_name"],
                high=sum(row["threat_level"] == "High" for row in rows),
                worst_compound=min(row["compound"] for row in rows),
                top_terms=" ".join(
                    sorted(term_counts, key=lambda term: (-term_counts[term], term))[:5]
                ),
            )


def dense_message_clusters(context):
    for row_id, cluster in context.space.clusters(5).items():
        neighbour_count = len(context.space.neighbours[row_id])
        kind = "core" if neighbour_count >= 5 else "border" if cluster >= 0 else "noise"
        yield dict(
            row_id=row_id, neighbours=neighbour_count, point_kind=kind, cluster=cluster
        )


def match_messages_to_campaigns(context):
    space = context.space
    clusters = np.array(list(space.clusters(2).values()), int)
    clustered_vectors = space.matrix[clusters >= 0]
    clusters = clusters[clusters >= 0]
    for row in context.matches(context.latest):
        cosines = clustered_vectors @ space.vector(space.count(row["text"]))
        match_mask = cosines >= 0.955
        if match_mask.any():
            match_fields = dict(
                cluster=int(clusters[match_mask].min()),
                matches=int(match_mask.sum()),
                best_cosine=cosines.max(),
            )
            yield select_fields(row, "channel_id", "message_id") | match_fields


def message_topics(context):
    return [
        {"row_id": row_id} for row_id, counts in context.space.counts.items() if counts
    ]


def _campaigns(space):
    clusters = space.clusters(2)
    clustered_ids = [
        id_ for id_, cluster in clusters.items() if cluster >= 0 and space.counts[id_]
    ]
    return {
        cluster: set(ids) for cluster, ids in group(clustered_ids, clusters.get).items()
    }


def track_campaigns_across_runs(context):
    def find_best_match(row_ids, campaigns):
        overlaps = {
            id_: row_ids & members
            for id_, members in campaigns.items()
            if row_ids & members
        }
        sort_keys = {
            id_: (-len(shared), min(shared)) for id_, shared in overlaps.items()
        }
        return min(sort_keys, key=sort_keys.get, default=None)

    stored_texts = {row["row_id"]: row["message"] for row in context.dated}
    incoming_texts = (
        record["message"] for record in context.with_dates(context.batch_records)
    )
    texts = stored_texts | dict(
        enumerate(incoming_texts, max(stored_texts, default=0) + 1)
    )
    previous = _campaigns(context.space)
    current = _campaigns(VectorSpace(texts, context.stop_words))
    unmatched_ids = set(previous)
    for cluster, row_ids in current.items():
        parent = find_best_match(row_ids, previous)
        inherits_id = (
            parent is not None and find_best_match(previous[parent], current) == cluster
        )
        unmatched_ids -= {parent} if inherits_id else set()
        yield dict(
            previous_id=parent if inherits_id else None,
            status="continued" if inherits_id else "new" if parent is None else "split",
            messages=len(row_ids),
            new_messages=len(row_ids - stored_texts.keys()),
            parents=",".join(
                str(id_) for id_ in sorted(previous) if previous[id_] & row_ids
            ),
        )
    for id_ in unmatched_ids:
        status = (
            "dissolved" if find_best_match(previous[id_], current) is None else "merged"
        )
        yield dict(
            previous_id=id_, status=status, messages=0, new_messages=0, parents=""
        )
