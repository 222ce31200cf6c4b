"""Plain-Python reference implementations of the graph algorithms, for small graphs."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np


def nodes_of(edges):
    return sorted({a for a, _ in edges} | {b for _, b in edges})


def undirected(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def page_rank(edges, d=0.85):
    nodes = nodes_of(edges)
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    links = {(a, b) for a, b in edges if a != b}
    out = defaultdict(int)
    for a, _ in links:
        out[a] += 1
    m = np.zeros((n, n))
    for a, b in links:
        m[idx[b], idx[a]] += 1.0 / out[a]
    dangling = np.array([1.0 if out[t] == 0 else 0.0 for t in nodes])
    g = d * (m + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(np.eye(n) - g, np.full(n, (1 - d) / n))
    return {t: rank[idx[t]] for t in nodes}


def components(edges):
    adj = undirected(edges)
    comp = {}
    for t in nodes_of(edges):
        if t in comp:
            continue
        seen, queue = {t}, deque([t])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    queue.append(v)
        label = min(seen)
        for u in seen:
            comp[u] = (label, len(seen))
    return comp


def strong_components(edges):
    nodes = nodes_of(edges)
    fwd, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
        back[b].add(a)

    def reach(start, adj):
        seen, queue = {start}, deque([start])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    queue.append(v)
        return seen

    comp = {}
    for t in nodes:
        if t in comp:
            continue
        scc = reach(t, fwd) & reach(t, back)
        label = min(scc)
        for u in scc:
            comp[u] = (label, len(scc))
    return comp


def distances(edges, root):
    fwd = defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
    if root not in set(nodes_of(edges)):
        return {}
    dist, paths = {root: 0}, {root: 1}
    frontier = [root]
    while frontier:
        nxt = defaultdict(int)
        for u in frontier:
            for v in fwd[u]:
                if v not in dist:
                    nxt[v] += paths[u]
        for v, p in nxt.items():
            dist[v] = dist[frontier[0]] + 1
            paths[v] = p
        frontier = list(nxt)
    return {t: (dist[t], paths[t]) for t in dist}


def cores(edges):
    adj = undirected(edges)
    nodes = nodes_of(edges)
    deg = {t: len(adj[t]) for t in nodes}
    core = {}
    left = set(nodes)
    d = dict(deg)
    k = 0
    while left:
        k = max(k, min(d[t] for t in left))
        peel = [t for t in left if d[t] <= k]
        while peel:
            t = peel.pop()
            if t not in left:
                continue
            left.discard(t)
            core[t] = k
            for v in adj[t]:
                if v in left:
                    d[v] -= 1
                    if d[v] <= k:
                        peel.append(v)
    return {t: (deg[t], core[t]) for t in nodes}


def triangles(edges):
    adj = undirected(edges)
    count = defaultdict(int)
    for a in adj:
        for b in adj[a]:
            if b <= a:
                continue
            for c in adj[a] & adj[b]:
                if c > b:
                    count[a] += 1
                    count[b] += 1
                    count[c] += 1
    return {t: count[t] for t in nodes_of(edges)}
