"""Independent single-machine implementations used as test oracles for the wiki jobs."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

LINK = re.compile(r"\[\[(.*?)\]\]")
WRAP = "root-of-test"


def strip_control(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse(line: str):
    """(reason, title, text) of one dump line."""
    if all(ord(c) <= 0x20 for c in line):
        return "blank", None, None
    try:
        root = ET.fromstring(f"<{WRAP}>{line}</{WRAP}>")
    except ET.ParseError:
        return "malformed", None, None
    titles = list(root.iter("title"))
    texts = list(root.iter("text"))
    if not titles:
        return "no_title", None, None
    if not texts:
        return "no_text", None, None
    return None, "".join(titles[0].itertext()), "".join(texts[0].itertext())


def edges(lines):
    out = []
    for line in lines:
        reason, title, text = parse(line)
        if reason:
            continue
        src = strip_control(title)
        for m in LINK.finditer(text):
            raw = m.group(1)
            if re.search(r"[\n\r\u0085  ]", raw):
                continue
            dst = strip_control(raw)
            if dst:
                out.append((src, dst))
    return out


def pagerank(edge_list, steps=3, damping=0.85, initial=0.15, base=0.15):
    deg = Counter(s for s, _ in edge_list)
    nodes = {s for s, _ in edge_list} | {d for _, d in edge_list}
    ranks = {n: initial for n in nodes}
    history = []
    for _ in range(steps):
        inflow = defaultdict(float)
        for s, d in edge_list:
            inflow[d] += ranks[s] / deg[s]
        ranks = {n: base + damping * inflow.get(n, 0.0) for n in nodes}
        history.append(ranks)
    return history
