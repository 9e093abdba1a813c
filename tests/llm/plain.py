"""Plain single-machine versions of the text jobs, written for clarity, to compare results with."""

import base64
import hashlib
import itertools
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def order(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def kept_lines(docs):
    """(doc_id, n_lines, n_dropped, text) of each document."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owner = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                owner[key(line)] = min(order(doc_id), owner.get(key(line), 2**64))
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if owner.get(key(x), order(doc_id)) == order(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def captures(pages):
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of each page."""
    first = {}
    for page_id, _, html in pages:
        first[html or ""] = min(order(page_id), first.get(html or "", 2**64))
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first[html or ""] != order(page_id)
        out.append((page_id, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None))
    return out


def targets(docs, weights=(5, 2, 1), most=3):
    """Target words of each source: (source, text) rows shared out by weight, cut at ``most`` times the size."""
    size = {}
    for source, text in docs:
        size[source] = size.get(source, 0) + len(WORD.findall(text or ""))
    names = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None] * (None in size)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_, rest = {}, set(names), float(sum(size.values()))
    while open_:
        share = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * size[s]}
        for s in full or open_:
            target[s] = float(most * size[s]) if full else share * weight[s]
        rest -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return size, target


def url_verdict(url, rules, default="allow"):
    """(host, path, rule, verdict) of a URL."""
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2], re.S).groups()
        host = host.translate(LOWER)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, default)


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_components(docs, n=2, percent=80):
    """(doc_id, n_shingles, component_id): links of at least ``percent`` overlap, followed to their end."""
    sets = [(doc_id, shingles(text, n)) for doc_id, text in docs]
    holders, root = {}, list(range(len(docs)))

    def find(a):
        while root[a] != a:
            root[a] = root[root[a]]
            a = root[a]
        return a

    for a, (_, mine) in enumerate(sets):
        common = {}
        for s in mine:
            for b in holders.setdefault(s, []):
                common[b] = common.get(b, 0) + 1
            holders[s].append(a)
        for b, both in common.items():
            if 100 * both >= percent * (len(mine) + len(sets[b][1]) - both):
                root[find(a)] = find(b)
    least = {}
    for a, (doc_id, _) in enumerate(sets):
        least[find(a)] = min(order(doc_id), least.get(find(a), 2**64))
    return [(doc_id, len(mine), least[find(a)]) for a, (doc_id, mine) in enumerate(sets)]


def text_without_repeats(docs, width=100):
    """(doc_id, n_bytes, n_removed, n_spans, remaining bytes): bytes of strings that also start earlier go."""
    seen, out = set(), {}
    for k in sorted(range(len(docs)), key=lambda k: order(docs[k][0])):
        data = (docs[k][1] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - width + 1):
            piece = data[at : at + width]
            if piece in seen:
                gone[at : at + width] = b"\1" * width
            seen.add(piece)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[k] = (docs[k][0], len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return [out[k] for k in range(len(docs))]


def base_quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def text_without_repeated_spans(docs, window=13):
    """(doc_id, n_words, n_removed, remaining words): words of windows that an earlier document holds go."""
    seen, out = set(), {}
    for k in sorted(range(len(docs)), key=lambda k: order(docs[k][0])):
        words = WORD.findall(docs[k][1] or "")
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        out[k] = (docs[k][0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return [out[k] for k in range(len(docs))]


def aligned_tokens(docs, encode_a, encode_b):
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups): ``encode`` returns ids with their bytes."""
    linked, rows, count = [], [], {}
    for _, text in docs:
        a, b = (encode(text) if text else [] for encode in (encode_a, encode_b))
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            a = b = []
        ends = [dict(zip(itertools.accumulate(len(x) for _, x in side), range(1, len(side) + 1))) for side in (a, b)]
        cuts = [(0, 0)] + [(ends[0][e], ends[1][e]) for e in ends[0] if e in ends[1]]
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in itertools.pairwise(cuts)]
        linked.append([(x[-1][0], y[-1][0]) for x, y in groups])
        rows.append((len(a), len(b), ";".join("|".join(",".join(str(i) for i, _ in side) for side in g) for g in groups)))
        for pair in linked[-1]:
            count[pair] = count.get(pair, 0) + 1
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    sums = [(len(x), len(x), sum(count[p] == highest[p[1]] for p in x), sum(count[p] for p in x)) for x in linked]
    return [(d[0], *r[:2], *s, r[2]) for d, r, s in zip(docs, rows, sums, strict=True)]


def hard_negatives(rows, anchors, positives=5, negatives=3, low=50, high=95):
    """(anchor, positive, rank, negative, positive score, negative score) of rows (id, label, vector), by sorting all scores."""
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            fits = [x for x in scores if x[2] != label and low * -s <= 100 * -x[0] <= high * -s][:negatives]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fits)]
    return out
