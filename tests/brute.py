"""Plain-Python versions of the library's rules, used as an independent oracle in tests.

They run on the small test tables only, row by row, and share no code with
the Spark implementation.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

TITLE = re.compile(r"<title>(.*?)</title>", re.S)
BODY = re.compile(r"<text[^>]*>(.*?)</text>", re.S)
TOKEN = re.compile(r"\[[^\n\r\u0085  ]+?\]")


def usable(record: str) -> bool:
    return "</page>" in record and TITLE.search(record) is not None


def title_of(record: str) -> str:
    return TITLE.search(record).group(1)


def body_of(record: str) -> str:
    m = BODY.search(record)
    return m.group(1) if m else ""


def name_of(title: str) -> str:
    return re.sub(r"\s", "_", title)


def tokens_of(body: str) -> list[str]:
    return TOKEN.findall(body.replace(" ", "_"))


def inner_of(token: str) -> str:
    if token.startswith("[["):
        return token[2:]
    return token[1:]


def is_article(token: str) -> bool:
    inner = inner_of(token)
    return (
        len(inner) >= 2 and len(token) <= 100
        and not (inner[:1] and inner[0] in "#,.&'-{")
        and not any(c in token for c in ":,&")
    )


def target_of(token: str) -> str:
    inner = inner_of(token)
    cut = re.match(r"[^\]|#]*", inner).group(0)
    return re.sub(r"\s", "_", cut)


def distinct_blocks(rows):
    """rows: iterable of dicts with record_id; keep the first of each id."""
    seen = {}
    for r in rows:
        seen.setdefault(r["record_id"], r)
    return list(seen.values())


def edges_of_blocks(blocks, normalize=True):
    out = []
    for b in blocks:
        rec = b["record"]
        if not usable(rec):
            continue
        title = title_of(rec)
        src = name_of(title) if normalize else title
        for tok in tokens_of(body_of(rec)):
            if is_article(tok):
                dst = target_of(tok)
                if dst:
                    out.append((src, dst))
    return out


def adjacency(edges):
    links = defaultdict(list)
    for s, d in edges:
        links[s].append(d)
    return {p: sorted(ls) for p, ls in links.items()}


def pagerank(ranks: dict, links: dict, steps: int, damping: float = 0.85) -> dict:
    """ranks: page -> rank; links: page -> list of targets (all entries)."""
    current = dict(ranks)
    for _ in range(steps):
        inbound = defaultdict(float)
        for u, ls in links.items():
            if u not in current or not ls:
                continue
            share = current[u] / len(ls)
            for v in ls:
                if v in current:
                    inbound[v] += share
        current = {p: (1 - damping) + damping * inbound.get(p, 0.0) for p in current}
    return current


def tie_key(rank: float) -> Decimal:
    return Decimal(repr(rank + 1e-11)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)


def beats(u, ru, v, rv) -> bool:
    ku, kv = tie_key(ru), tie_key(rv)
    return ku > kv or (ku == kv and u < v)


def utf8(s):
    return s.encode("utf-8") if isinstance(s, str) else s


def peel(ranks: dict, links: dict, rounds=range(10), steps=2, damping=0.85):
    """Returns list of (round, page, rank)."""
    live = dict(ranks)
    out = []
    for rnd in rounds:
        if not live:
            break
        for _ in range(steps):
            inbound = defaultdict(float)
            for u in live:
                ls = links.get(u, [])
                if not ls:
                    continue
                share = live[u] / len(ls)
                for v in ls:
                    if v in live:
                        inbound[v] += share
            live = {p: (1 - damping) + damping * inbound.get(p, 0.0) for p in live}
        in_nb = defaultdict(set)
        for u in live:
            for v in links.get(u, []):
                if v in live and v != u:
                    in_nb[v].add(u)
        top = []
        for v in live:
            if not any(beats(utf8(u), live[u], utf8(v), live[v]) for u in in_nb[v]):
                top.append(v)
        for v in top:
            out.append((rnd, v, live[v]))
        for v in top:
            del live[v]
    return out


def parse_state_line(line: str):
    clean = re.sub(r"[ \t\r]+$", "", line)
    m = re.match(r"^!(\d+)!", clean)
    rnd = int(m.group(1)) if m else 0
    body = clean[m.end():] if m else clean
    if "\t" not in body:
        return None
    fields = body.split("\t")
    page = fields[0]
    rank_text = fields[1]
    if not page or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", rank_text):
        return None
    link_field = fields[2] if len(fields) > 2 else ""
    links = [x.strip() for x in link_field.split(", ")]
    links = [x for x in links if x]
    return page, float(rank_text), links, rnd


def counter(items) -> Counter:
    return Counter(items)
