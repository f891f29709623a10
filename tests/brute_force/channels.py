"""Reference implementations for channel links, crawl state and the mention graph."""

import re
from collections import Counter

from tests.brute_force import rules
from tests.brute_force.rules import group, select_fields
from tests.brute_force.world import span


def normalize_channel_links(world):
    for row in world.table("crawl_log"):
        link = row["link"] or ""
        name = link.strip().removeprefix("@")
        trimmed_link = link.partition(")")[0].strip()
        match = re.search(r"t\.example/(joinchat/)?([a-zA-Z0-9_-]+)", trimmed_link)
        prefix = "https://t.example/joinchat/" if "joinchat" in trimmed_link else ""
        yield dict(
            entry_id=row["entry_id"],
            registry_handle=(
                f"@{name}" if re.fullmatch(rules.HANDLE_PATTERN, name) else None
            ),
            handle=rules.extract_link_handle(link),
            clean_link=(
                trimmed_link
                if re.fullmatch(r"\w{5,}", trimmed_link, re.ASCII)
                else match and prefix + match[2]
            ),
        )


def channel_mentions(world):
    for row in world.latest:
        yield from (
            select_fields(row, "channel_id", "message_id") | {"handle": handle}
            for handle in rules.mentions(row["text"])
        )


def mention_edges(world):
    rows = [
        row | {"target": handle}
        for row in world.matches(world.latest)
        for handle in rules.mentions(row["text"])
    ]
    edges = group(rows, lambda row: (row["channel"].lower(), row["target"]))
    for (source, target), edge_rows in edges.items():
        yield dict(
            source=source,
            target=target,
            messages=len(edge_rows),
            resolved=target in world.by_handle,
            **span(edge_rows),
        )


def links(world):
    """Return the edge weights between archived channels, excluding self-loops."""
    edges = [
        edge
        for edge in mention_edges(world)
        if edge["resolved"] and edge["source"] != edge["target"]
    ]
    return {(edge["source"], edge["target"]): edge["messages"] for edge in edges}


def channel_registry(world):
    entries = [
        row
        for row in world.table("crawl_log")
        if row["entry_kind"] in ("discovered", "processed")
    ]
    entries.sort(key=lambda row: (row["logged_at"], row["entry_id"]))
    for handle, rows in group(
        entries, lambda row: rules.extract_link_handle(row["link"])
    ).items():
        titles = [
            row["source_title"] for row in rows if row["entry_kind"] == "discovered"
        ]
        if handle:
            yield dict(
                handle=handle,
                discoveries=len(titles),
                processed=len(titles) < len(rows),
                first_logged=rows[0]["logged_at"],
                source_title=next(filter(None, reversed(titles)), None),
            )


def _summarize_channel(world, handle):
    rows = world.by_handle.get(handle, [])
    return dict(
        handle=handle,
        resolved=bool(rows),
        messages=len(rows),
        newest=span(rows)["last_seen"],
    )


def resolve_channels(world):
    return [_summarize_channel(world, handle) for handle in world.seeds]


def channel_frontier(world):
    pending = sorted(
        row["handle"] for row in channel_registry(world) if not row["processed"]
    )
    return [
        _summarize_channel(world, handle) | {"is_next": handle == pending[0]}
        for handle in pending
    ]


def discover_channels(world):
    for handle, (depth, title) in world.discovered.items():
        resolved = handle in world.by_handle
        yield dict(
            handle=handle,
            depth=depth,
            resolved=resolved,
            was_read=resolved and depth < 2,
            source_title=title,
        )


def shortest_paths(edges, seeds):
    """Return the hop count and origin seed of each reachable node, using breadth-first search."""
    paths = {seed: (0, seed) for seed in seeds}
    while frontier := [
        (dst, paths[src]) for src, dst in edges if src in paths and dst not in paths
    ]:
        for node, (hops, origin) in sorted(frontier):
            paths.setdefault(node, (hops + 1, origin))
    return paths


def reachable_channels(world):
    paths = shortest_paths(
        [(edge["source"], edge["target"]) for edge in mention_edges(world)], world.seeds
    )
    return [
        dict(handle=handle, hops=hops, origin=origin)
        for handle, (hops, origin) in paths.items()
    ]


def page_rank(nodes, weights):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * total
            for node, total in contributions.items()
        }
    return scores


def channel_influence_rank(world):
    weights = links(world)
    in_degrees = Counter(target for _, target in weights)
    for handle, score in page_rank(world.by_handle, weights).items():
        yield dict(handle=handle, score=score, mentioned_by=in_degrees[handle])


def channel_networks(world):
    for handle, members in rules.components(world.by_handle, links(world)).items():
        yield dict(handle=handle, network=min(members), channels=len(members))


def channel_communities(world):
    return [{"handle": handle} for handle in world.by_handle]
